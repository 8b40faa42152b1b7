"""Streaming jobs fed in two arrivals with a restart equal their batch counterparts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricepulse import streaming
from pricepulse.plans import demography, prices
from pricepulse.sources import read_table
from tests.conftest import data_dir

FOLDER = "odd"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def arrive_in_two(spark, name, tmp_path):
    """Write table ``name`` into a fresh folder in two halves; return (folder, add_second_half)."""
    table = read_table(spark, data_dir(FOLDER), name).withColumn("_half", F.rand(seed=7) < 0.5)
    folder = str(tmp_path / f"{name}-arrivals")
    table.where("_half").drop("_half").write.mode("append").parquet(folder)

    def second():
        table.where(~F.col("_half")).drop("_half").write.mode("append").parquet(folder)
    return folder, second


@pytest.fixture()
def tables(spark):
    return lambda name: read_table(spark, data_dir(FOLDER), name)


def two_runs(run, second):
    first = run()
    first.count()
    second()
    return run()


def test_price_stats_stream_equals_batch(spark, tables, tmp_path):
    folder, second = arrive_in_two(spark, "prices", tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = two_runs(lambda: streaming.price_stats_stream(spark, folder, tables("watchlist"), out, ckpt), second)
    assert bag(result) == bag(prices.price_stats(tables("prices"), tables("watchlist")))


def test_city_demographics_stream_equals_batch(spark, tables, tmp_path):
    folder, second = arrive_in_two(spark, "users", tmp_path)
    stats = prices.price_stats(tables("prices"), tables("watchlist"))
    qualifying = prices.above_mean_cities(prices.above_mean_prices(tables("prices"), stats, tables("watchlist")))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = two_runs(lambda: streaming.city_demographics_stream(
        spark, folder, qualifying, tables("cities"), tables("city_bridge"), out, ckpt), second)
    expected = demography.city_demographics(qualifying, tables("cities"), tables("city_bridge"), tables("users"))
    assert bag(result) == bag(expected)


def test_user_dedup_stream_emits_each_distinct_row_once(spark, tables, tmp_path):
    folder, second = arrive_in_two(spark, "users", tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = two_runs(lambda: streaming.user_dedup(spark, folder, out, ckpt), second)
    assert bag(result) == bag(tables("users").distinct())


def test_registrations_daily_counts_late_rows(spark, tables, tmp_path):
    folder, second = arrive_in_two(spark, "users", tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = two_runs(lambda: streaming.registrations_daily(spark, folder, out, ckpt), second)
    firsts = demography.first_registrations(tables("users"))
    day = F.date_from_unix_date(F.floor(F.col("create_date") / 86_400_000).cast("int"))
    expected = firsts.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("registrations"))
    assert bag(result) == bag(expected)


def test_above_mean_alerts_are_emitted_once(spark, tables, tmp_path):
    folder, second = arrive_in_two(spark, "prices", tmp_path)
    stats = prices.price_stats(tables("prices"), tables("watchlist"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = two_runs(lambda: streaming.above_mean_alerts(spark, folder, stats, tables("watchlist"), out, ckpt),
                      second)
    expected = prices.above_mean_prices(tables("prices"), stats, tables("watchlist"))
    assert bag(result.drop("excess")) == bag(expected)
    assert result.where(F.col("excess") <= 0).count() == 0


def test_one_file_per_batch_gives_the_same_statistics(spark, tables, tmp_path):
    folder = str(tmp_path / "prices-files")
    tables("prices").repartition(4).write.parquet(folder)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    result = streaming.price_stats_stream(spark, folder, tables("watchlist"), out, ckpt, max_files_per_trigger=1)
    assert bag(result) == bag(prices.price_stats(tables("prices"), tables("watchlist")))
    # One snapshot folder per micro-batch: four files gave four batches.
    import os
    assert len([d for d in os.listdir(out) if d.startswith("batch-")]) == 4


def test_other_files_beside_the_table_are_ignored(spark, tmp_path):
    from pricepulse import jobs
    from pricepulse.schemas import INPUTS
    tables = {"prices": [(1, 1, "10"), (1, 1, "30,5")], "prices_old": [(1, 1, "99")], "watchlist": [(1,)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUTS[name.split("_")[0]]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.streaming_price_stats(spark, str(tmp_path)).collect() == jobs.price_stats(spark, str(tmp_path)).collect()
