"""Streams over folders the tests fill: results equal the batch answer, a restart from the
checkpoint resumes without recounting, and only the job's own queries are touched."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from quarry.session import unique_name
from quarry.streaming.counts import number_counts, own_queries, start_number_counts, stop_own


def _json_file(path: str, records: list[dict]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def _counts(df) -> dict:
    return {r["random_number"]: r["count"] for r in df.collect()}


def test_counts_equal_batch_and_resume(spark, tmp_folder):
    folder, ck = f"{tmp_folder}/ticks", f"{tmp_folder}/ck"
    # Made-up tick records: fractional epoch seconds, a repeat, a NULL number and a late record.
    first = [{"unix_timestamp": 1717228805.993913, "random_number": 7},
             {"unix_timestamp": 1717228805.993913, "random_number": 7},
             {"unix_timestamp": 1717228814.4, "random_number": None},
             {"unix_timestamp": 1717225000.5, "random_number": 2}]
    _json_file(f"{folder}/0.json", first[:2])
    _json_file(f"{folder}/1.json", first[2:])
    name = unique_name("numbers")
    assert _counts(number_counts(spark, folder, name, ck)) == {7: 2, None: 1, 2: 1}
    _json_file(f"{folder}/2.json", [{"unix_timestamp": 1717230000.25, "random_number": 2}])
    again = unique_name("numbers")
    assert _counts(number_counts(spark, folder, again, ck)) == {7: 2, None: 1, 2: 2}
    assert _counts(spark.table(again)) == {7: 2, None: 1, 2: 2}


def test_epoch_becomes_timestamp(spark, tmp_folder):
    _json_file(f"{tmp_folder}/t/0.json", [{"unix_timestamp": 1717228805.5, "random_number": 1}])
    df = spark.read.schema("unix_timestamp double, random_number int").json(f"{tmp_folder}/t")
    ts = df.select(F.timestamp_seconds("unix_timestamp").alias("t")).first()["t"]
    assert ts is not None


def test_only_own_queries_are_stopped(spark, tmp_folder):
    _json_file(f"{tmp_folder}/w/0.json", [{"unix_timestamp": 1.5, "random_number": 1}])
    other = (spark.readStream.format("rate").load().writeStream.format("memory")
             .queryName(unique_name("other")).start())
    mine = unique_name("mine")
    q = start_number_counts(spark, f"{tmp_folder}/w", mine, f"{tmp_folder}/ck", until_caught_up=False)
    try:
        q.processAllAvailable()
        assert q.isActive and _counts(spark.table(mine)) == {1: 1}  # readable while running
        assert [n for n, _ in own_queries(spark, {mine})] == [mine]
        assert [n for n, _ in stop_own(spark, {mine})] == [mine]
        assert other.isActive and not q.isActive
        assert _counts(spark.table(mine)) == {1: 1}
    finally:
        other.stop()
