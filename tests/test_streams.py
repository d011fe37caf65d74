"""Streaming jobs: the final output equals the batch job, however the input is split and restarted."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlight.operators import churn as ch
from ledgerlight.plans import churn
from ledgerlight.streaming import churn as churn_stream
from tests.conftest import assert_same_rows


def split_into_files(data_dir: str, name: str, folder, parts: int, first: int = 0, last: int | None = None) -> str:
    """Write parts ``first..last-1`` of a table cut into ``parts`` files in row order (arrival over time)."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return str(folder) + "/"


def test_churn_stream_equals_batch_across_restarts(spark, data_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    churn.load_or_train(spark, data_dir, model_dir)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The first run sees two of four files; a restart on the same checkpoint sees the rest as they arrive.
    src = split_into_files(data_dir, "churn_requests", tmp_path / "in", 4, 0, 2)
    churn_stream.churn_score_stream(spark, data_dir, src, out, ckpt, model_dir, max_files_per_trigger=1)
    split_into_files(data_dir, "churn_requests", tmp_path / "in", 4, 2, 4)
    got = churn_stream.churn_score_stream(spark, data_dir, src, out, ckpt, model_dir, max_files_per_trigger=1)
    model = churn.load_or_train(spark, data_dir, model_dir)
    batch = ch.score_requests(model, ch.conform_requests(churn.requests(spark, data_dir)))
    cols = ["request_id", "customer_id", "churn_probability", "churn_probability_pct", "risk_level", "risk_color"]
    assert_same_rows(got.select(*cols).collect(), batch.select(*cols).collect())
    assert got.count() == got.select("request_id").distinct().count()


def test_late_replays_are_dropped_while_state_stays_level(spark, data_dir, tmp_path, monkeypatch):
    """Twelve files, each also holding the file before it and the very first one; ids are remembered for no time at all."""
    table = pq.read_table(os.path.join(data_dir, "churn_requests.parquet")).slice(0, 600)
    os.makedirs(tmp_path / "in")
    for i in range(12):
        parts = [table.slice(50 * p, 50) for p in dict.fromkeys((i, max(0, i - 1), 0))]
        pq.write_table(pa.concat_tables(parts), tmp_path / "in" / f"part-{i:03d}.parquet")
    runs, run = [], churn_stream.run_batches
    monkeypatch.setattr(churn_stream, "run_batches", lambda *a: runs.append(run(*a)))
    got = churn_stream.churn_score_stream(spark, data_dir, f"{tmp_path}/in/", max_files_per_trigger=1, remembered="0 seconds")
    ids = [r.request_id for r in got.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == set(table["request_id"].to_pylist())
    held = [p["stateOperators"][0]["numRowsTotal"] for p in runs[0].recentProgress if p["numInputRows"]]
    assert len(held) == 12 and max(held) <= 300


def test_streams_without_input_give_no_rows(spark, data_dir, tmp_path):
    from ledgerlight.streaming import anomaly as anomaly_stream
    from ledgerlight.streaming import revenue as revenue_stream

    os.makedirs(tmp_path / "in")
    for job in (churn_stream.churn_score_stream, anomaly_stream.anomaly_stream_scores, revenue_stream.monthly_revenue_stream):
        assert job(spark, data_dir, f"{tmp_path}/in/").count() == 0
