"""The window stream against the same report over a table, with files in any order and a restart between them."""

from __future__ import annotations

import random

import pytest

from quarry.session import unique_name
from quarry.sources.saved import SavedTable
from quarry.streaming.windows import number_windows, window_report
from tests.oracle import normalise


@pytest.fixture()
def ticks(spark):
    # Made-up records: repeats far apart, NULLs in each column, both ends of a window.
    rng = random.Random(1)
    rows = [(1717225200 + rng.randrange(3000) + rng.choice([0.0, 0.25, 0.999999]), rng.choice([1, 5, None])) for _ in range(300)]
    rows += rows[:40] + [(None, 3), (None, 3), (None, None), (1717225500.0, None), (1717225499.999999, 9)]
    rng.shuffle(rows)
    return [spark.createDataFrame(part, "unix_timestamp double, random_number int") for part in (rows[:120], rows[120:200], rows[200:])]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_stream_equals_the_report_over_a_table(spark, ticks, tmp_folder, order):
    folder, name = f"{tmp_folder}/ticks", unique_name("windows")
    seen = None
    for i in order:
        ticks[i].coalesce(1).write.mode("append").json(folder)
        seen = ticks[i] if seen is None else seen.union(ticks[i])
        got = number_windows(spark, folder, name, f"{tmp_folder}/checkpoint", files_per_trigger=1)
        assert normalise(got.collect()) == normalise(window_report(seen).collect())
    assert SavedTable(spark, name).read().agg({"records": "sum"}).first()[0] == seen.where("unix_timestamp is not null").distinct().count()
    assert spark.read.parquet(f"{SavedTable(spark, name).folder}_refused").count() == 3
