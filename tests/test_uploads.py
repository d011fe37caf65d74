"""Uploaded CSV files: tokenizer rules, kinds, profiles and the analysis store, against brute-force pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import uploads as up
from ledgerlight.plans import uploads
from ledgerlight.sources.analysis_store import AnalysisStore
from ledgerlight.sources.csv_upload import MISSING_TOKENS, _parse_partition, parse_uploads, tokenize

# Made-up upload contents for the tests, including broken files.
FILES = {
    "u1": "id,score,flag,city,empty,id\r\n1,2.5,True,Oslo,,7\r\n2,NA,False,\"Bergen, Vest\",,8\r\n3,4.0,True,-,,9\r\n4,1e2,False,Oslo,,10\r\n",
    "u2": "a,b\n1,2\n2,4\n3,6\n4,8\n5,11",
    "u3": "",
    "u4": "x,y\n",
    "u5": "x,y\n1,\"open quote\n2,3\n",
    "u6": "v\n5\n5\n",
}


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(k, f"{k}.csv", None, v) for k, v in FILES.items()]
    df = spark.createDataFrame(rows, "upload_id string, filename string, uploaded_at timestamp_ntz, content string")
    return df


def test_tokenizer_rules():
    status, error, header, rows = tokenize(FILES["u1"])
    assert status == "complete" and header == ["id", "score", "flag", "city", "empty", "id.1"]
    assert rows[1][3] == "Bergen, Vest"
    assert tokenize(FILES["u3"])[:2] == ("error", "unparseable")
    assert tokenize(FILES["u4"])[:2] == ("error", "empty")
    assert tokenize(FILES["u5"])[:2] == ("error", "unparseable")


def test_kinds_and_missing(spark, made_up):
    parsed = parse_uploads(made_up)
    types = {(r.upload_id, r.column_name): (r.kind, r.missing) for r in up.column_types(parsed).collect()}
    assert types[("u1", "id")] == ("numeric", 0)
    assert types[("u1", "score")] == ("numeric", 1)
    assert types[("u1", "flag")] == ("boolean", 0)
    assert types[("u1", "city")] == ("categorical", 0)
    assert types[("u1", "empty")] == ("numeric", 4)
    assert not any(k[0] in ("u3", "u4", "u5") for k in types)


def test_numeric_profiles_match_pandas(spark, made_up):
    parsed = parse_uploads(made_up)
    cell = up.cells(parsed)
    types = up.column_types(parsed, cell)
    prof = {(r.upload_id, r.column_name): r for r in up.numeric_profiles(up.numeric_values(cell, types)).collect()}
    x = pd.Series([2.5, 4.0, 100.0])
    p = prof[("u1", "score")]
    assert (p["count"], p.missing) == (3, 1)
    assert p.median == round(x.median(), 4) and p.q25 == round(x.quantile(0.25), 4) and p.std == round(x.std(), 4)
    e = prof[("u1", "empty")]
    assert e["count"] == 0 and e.mean is None and e.std is None


def test_constant_column_histogram(spark, made_up):
    parsed = parse_uploads(made_up)
    cell = up.cells(parsed)
    types = up.column_types(parsed, cell)
    h = up.histograms(up.numeric_values(cell, types), types).where("upload_id = 'u6'").orderBy("bin").collect()
    assert len(h) == 20 and h[10]["count"] == 2 and h[0].bin_start == 4.5


def test_store_keeps_one_analysis_per_upload(spark, made_up, tmp_path):
    store = AnalysisStore(spark, str(tmp_path / "store"))
    uploads.analyze(spark, made_up, store)
    first = {r.analysis_id for r in store.current().collect()}
    uploads.analyze(spark, made_up, store)  # resumes: nothing new to analyse
    assert {r.analysis_id for r in store.current().collect()} == first and len(first) == len(FILES)
    uploads.analyze(spark, made_up.where("upload_id <> 'u6'"), store, resume=False)
    cur = {r.upload_id: r for r in store.current().collect()}
    assert len(cur) == store.current().count() == len(FILES)
    assert [u for u, r in cur.items() if r.analysis_id in first] == ["u6"]
    assert {r.analysis_id for r in store.read("column_stats").collect()} <= {r.analysis_id for r in cur.values()}
    assert (cur["u3"].status, cur["u3"].error) == ("error", "unparseable")
    assert (cur["u4"].status, cur["u4"].error, cur["u4"].grade) == ("error", "empty", None)
    assert cur["u2"].rows == 5 and cur["u2"].columns == 2 and cur["u2"].grade == "Excellent"
    assert cur["u2"].started_at <= cur["u2"].completed_at
    one = store.fetch(cur["u2"].analysis_id).collect()
    assert len(one) == 1 and store.fetch("no-such-id").count() == 0
    corr = store.read("correlations").where(F.col("analysis_id") == cur["u2"].analysis_id).collect()
    assert corr[0].col_a == "a" and corr[0].correlation == round(np.corrcoef([1, 2, 3, 4, 5], [2, 4, 6, 8, 11])[0, 1], 4)


def test_a_stopped_run_keeps_its_finished_groups(spark, made_up, tmp_path, monkeypatch):
    store = AnalysisStore(spark, str(tmp_path / "store"))
    uploads.analyze(spark, made_up.where("upload_id = 'u1'"), store)
    analyses, calls = uploads._analyses, []

    def stops_at_the_second(own):
        calls.append(sorted(r.upload_id for r in own.select("upload_id").collect()))
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return analyses(own)

    monkeypatch.setattr(uploads, "_analyses", stops_at_the_second)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        uploads.analyze(spark, made_up, store, group_bytes=20)
    assert {r.upload_id for r in store.current().collect()} == {"u1", *calls[0]}
    uploads.analyze(spark, made_up, store, group_bytes=20)
    assert sorted(r.upload_id for r in store.current().collect()) == sorted(FILES)
    assert sorted(u for i, own in enumerate(calls) if i != 1 for u in own) == sorted(FILES.keys() - {"u1"})
    assert {r.upload_id for r in store.read("column_stats").collect()} == {"u1", "u2", "u6"}


def test_uploads_of_the_data(spark, data_dir):
    res = uploads.analyze_uploads(spark, data_dir)
    n = res.count()
    assert n == res.select("upload_id").distinct().count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kinds_and_missing_match_pandas_reader(spark, folder):
    """Status, header names, kinds and missing counts agree with pandas' CSV reader on every upload."""
    import io
    import os
    import warnings

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.upload_id, r.column_name): (r.kind, r.missing) for r in uploads.upload_column_types(spark, d).collect()}
    files = pd.read_parquet(os.path.join(d, "csv_uploads.parquet")).drop_duplicates("upload_id")
    want = {}
    for uid, content in zip(files.upload_id, files.content):
        try:
            with warnings.catch_warnings():
                warnings.simplefilter("ignore")
                df = pd.read_csv(io.StringIO(content), keep_default_na=False, na_values=MISSING_TOKENS)
        except Exception:
            continue
        if len(df) == 0:
            continue
        for col in df.columns:
            s = df[col]
            kind = "boolean" if s.dtype == bool else "numeric" if pd.api.types.is_numeric_dtype(s) else "categorical"
            want[(uid, col)] = (kind, int(s.isna().sum()))
    assert got == want


def test_csv_file_reader_types_and_profile(spark, tmp_path):
    from ledgerlight.plans.profile import analyze_csv
    from ledgerlight.sources.csv_files import read_csv

    # A made-up CSV file for the test, with tokens, a repeated name and quoted commas.
    path = tmp_path / "sales.csv"
    path.write_text('id,amount,ok,city,id\r\n1,2.5,True,"Oslo, N",9\r\n2,NA,False,Bergen,8\r\n3,4,True,-,7\r\n')
    df = read_csv(spark, str(path))
    assert df.columns == ["id", "amount", "ok", "city", "id.1"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "boolean", "string", "bigint"]
    assert df.where("amount is null").count() == 1 and df.where("city = 'Oslo, N'").count() == 1
    prof = {r.column_name: r for r in analyze_csv(spark, str(path), store_root=str(tmp_path / "store")).collect()}
    assert prof["amount"]["count"] == 2 and prof["amount"].missing == 1 and prof["amount"].mean == 3.25
    empty = tmp_path / "empty.csv"
    empty.write_text("a,b\n")
    with pytest.raises(ValueError):
        read_csv(spark, str(empty))


def test_csv_file_reader_rejects_malformed_files(spark, tmp_path):
    from ledgerlight.sources.csv_files import read_csv

    # A made-up broken file for the test: the header has two fields, a data line has three.
    bad = tmp_path / "bad.csv"
    bad.write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        read_csv(spark, str(bad)).collect()


def test_findings_name_their_columns_and_figures(spark):
    # Made-up files: one with each kind of finding, one without any.
    rows = "".join(f"{i},{2 * i},{'' if i % 2 else 'x'},{9.0 if i == 9 else 1.0 + i % 2 / 10}\n" for i in range(10))
    contents = {"all": "a,b,gap,top\n" + rows, "none": "a\n1\n2\n3\n", "broken": 'a\n"1\n'}
    df = spark.createDataFrame([(k, k, None, v) for k, v in contents.items()], "upload_id string, filename string, uploaded_at timestamp_ntz, content string")
    parsed = parse_uploads(df)
    values, types, _ = uploads._numeric(parsed)
    found = up.findings(types, up.files(parsed), up.numeric_profiles(values), up.correlations(values)).orderBy("upload_id", "seq").collect()
    got = [(r.upload_id, r.seq, r.kind, r.columns, r.correlation) for r in found]
    assert got == [("all", 1, "high_missing", "gap", None), ("all", 2, "correlation", "a, b", 1.0), ("none", 1, "clean", "", None)]
    assert found[0].message.endswith("gap 50.0%") and found[1].message.endswith("a and b: 1.0")


def test_parsed_files_are_handed_on_in_parts():
    files = pd.DataFrame([(f"u{i}", "f.csv", "a\n" + "x" * 2_000_000) for i in range(9)], columns=["upload_id", "filename", "content"])
    parts = list(_parse_partition(iter([files])))
    assert len(parts) == 3 and pd.concat(parts)["upload_id"].tolist() == [f"u{i}" for i in range(9) for _ in range(2)]
