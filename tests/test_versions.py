"""Versions of saved results: one switch for readers, whole earlier versions after a failure, fingerprints of rows."""

from __future__ import annotations

import pytest

from ledgerlight.sources.versions import Versions, current_or_new, fingerprint


def test_versions_follow_each_other(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "saved"))
    assert versions.latest() == (0, {})
    for n in range(11):
        versions.commit(n, {"n": n, "text": "é"})
    assert versions.latest() == (11, {"n": 10, "text": "é"})
    with pytest.raises(RuntimeError, match="another writer"):
        versions.commit(5, {})
    assert versions.latest()[0] == 11


def test_a_failed_write_leaves_the_earlier_version(spark, tmp_path):
    root, write = str(tmp_path / "saved"), lambda folder: spark.range(3).write.parquet(folder)
    first = current_or_new(spark, root, "a", write)
    assert current_or_new(spark, root, "a", write) == first

    def fails(folder):
        write(folder)
        raise ValueError("stopped for the test")

    with pytest.raises(ValueError):
        current_or_new(spark, root, "b", fails)
    assert current_or_new(spark, root, "a", fails) == first
    assert current_or_new(spark, root, "b", write) != first


def test_fingerprint_ignores_order_only(spark):
    rows = [(1, "a", None), (2, None, 1.5), (2, None, 1.5), (3, "c", 0.1)]
    schema = "i long, t string, x double"
    own = fingerprint(spark.createDataFrame(rows, schema))
    assert own == fingerprint(spark.createDataFrame(rows[::-1], schema).repartition(3))
    others = [rows[:-1], rows + rows[:1], [(1, None, None), *rows[1:]], rows[:2] + rows[3:], []]
    assert len({own, *(fingerprint(spark.createDataFrame(r, schema)) for r in others)}) == 6
