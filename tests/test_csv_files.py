"""CSV files read in byte ranges: quoted line breaks on range borders, odd quotes and broken files, against Python's CSV module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from ledgerlight.sources import csv_files


@pytest.fixture
def small_ranges(spark):
    """Cuts files into ranges of 64 bytes, so that nearly every record crosses a border somewhere."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_state_after_a_line_equals_the_parser(spark):
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice('a,"" ') for _ in range(rng.randrange(9)))
        for start in ("", '"'):
            # A parser that meets a second line joins it to the record exactly if a quoted field is open.
            rows = list(csv.reader([start + text + "\n", 'z"\n']))
            assert csv_files.open_after(text, start == '"') == (len(rows) == 1), (start, text)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_on_range_borders(spark, small_ranges, tmp_path, end):
    rng = random.Random(7)
    # Made-up fields with line breaks, quotes and separators; one is longer than several ranges.
    pieces = ["a", "é", ",", '"', "\n", "\r\n", " ", "x,y", "1", 'say ""', "\n\n"]
    rows = [[str(i), "".join(rng.choice(pieces) for _ in range(rng.randrange(12))), rng.choice(["", "7", "NA"])] for i in range(120)]
    rows[40][1], rows[41][1] = 'long "quoted"\n' * 40, '5" pipe'
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([["id", "two\nlines", "id"], *rows])
    text = out.getvalue().replace('"5"" pipe"', '5" pipe') + end + "only id"
    path = tmp_path / "made up.csv"
    path.write_bytes(text.encode())
    got = csv_files.read_text_columns(spark, str(path))
    assert csv_files._lines(spark, str(path)).rdd.getNumPartitions() > 20
    assert got.columns == ["id", "two\nlines", "id.1"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*map(tuple, rows), ("only id", None, None)], key=str)


def test_folder_of_files_and_types(spark, small_ranges, tmp_path):
    for i in range(3):
        (tmp_path / f"part-{i}.csv").write_text(f'\nn,x,ok,t,none\n{i},1e{i},TRUE,"a\nb",\n{i + 5},NA,false,true,null\n')
    df = csv_files.read_csv(spark, str(tmp_path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "boolean", "string", "double"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [r for i in range(3) for r in ((i, 10.0**i, True, "a\nb", None), (i + 5, None, False, "true", None))], key=str
    )


# Made-up broken files.
@pytest.mark.parametrize("text", ["", "\n\n", "a,b\n", 'a,b\n1,"open\n2,3\n', "a,b\n1,2,3\n", 'a,b\n1,"x"y\n', 'a,"b\n1,2\n'])
def test_empty_and_unparseable_files_raise(spark, small_ranges, tmp_path, text):
    path = tmp_path / "broken.csv"
    path.write_text(text)
    with pytest.raises(ValueError, match="broken.csv"):
        csv_files.read_csv(spark, str(path))


def test_columns_are_stored_in_their_types(spark, tmp_path):
    # The last row decides the kinds of late and flag, long after the first rows that are looked at.
    lines = [f"{i},{i},true,x{i}" for i in range(3000)] + ["3000,2.5,maybe,"]
    (tmp_path / "made up.csv").write_text("\n".join(["n,late,flag,text", *lines]))
    df = csv_files.read_csv(spark, str(tmp_path / "made up.csv"))
    types = ["bigint", "double", "string", "string"]
    assert [t for _, t in df.dtypes] == [t for _, t in spark.read.parquet(*df.inputFiles()).dtypes] == types
    assert df.where("n = 3000").first()[:] == (3000, 2.5, "maybe", None) and df.count() == 3001
