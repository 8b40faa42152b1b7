"""Both ends of each group from one pass, and pairs that are dealt evenly over tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricepulse.operators import at_either_end, extremes, pair_extremes, repeated, value_ends
from pricepulse.plans.report_chain import run_reports
from tests.fixture import report_inputs

ROWS = "city string, product string, price float"


def made_up_prices() -> list[tuple]:
    draw = random.Random(4)
    return [(draw.choice(["A", "A", "B", "C", None]), draw.choice(["x", "y", "z", None]), draw.choice([1.5, 2.0, 7.25, None]))
            for _ in range(400)] + [("D", "x", None), ("E", "x", 3.0)]


def plain_pairs(rows: list[tuple]) -> Counter:
    by_city = defaultdict(list)
    for city, product, price in rows:
        if city is not None and price is not None:
            by_city[city].append((price, product))
    pairs: Counter = Counter()
    for city, found in by_city.items():
        low, high = min(p for p, _ in found), max(p for p, _ in found)
        for a, cheap in found:
            for b, dear in found:
                if a == low and b == high:
                    pairs[city, cheap, low, dear, high] += 1
    return pairs


@pytest.mark.parametrize("chunk,most_parts", [(128, 100_000), (3, 100_000), (1, 5)])
def test_pairs_equal_the_plain_version(spark, monkeypatch, chunk, most_parts):
    monkeypatch.setattr(extremes, "CHUNK", chunk)
    monkeypatch.setattr(extremes, "MOST_PARTS", most_parts)
    rows = made_up_prices()
    marked = at_either_end(value_ends(spark.createDataFrame(rows, ROWS), ["city", "product"], "price"), "city")
    assert Counter(tuple(row) for row in pair_extremes(marked, "city", ["product"]).collect()) == plain_pairs(rows)


def test_rows_at_one_end_come_back_as_often_as_they_were(spark):
    rows = made_up_prices()
    marked = at_either_end(value_ends(spark.createDataFrame(rows, ROWS), ["city", "product"], "price"), "city")
    got = Counter(tuple(row) for row in repeated(marked, "low_rows").select("city", "product", "lo").collect())
    lowest = {city: min(p for c, _, p in rows if c == city and p is not None) for city in "ABCE"}
    lowest[None] = min(p for c, _, p in rows if c is None and p is not None)
    assert got == Counter(row for row in rows if row[2] is not None and row[2] == lowest.get(row[0]))


def test_a_city_with_a_million_pairs_is_spread_over_tasks(spark):
    tied = spark.range(2000).select(F.lit("A").alias("city"), F.lit("x").alias("product"),
                                    F.when(F.col("id") % 2 == 0, 1.0).otherwise(2.0).cast("float").alias("price"))
    marked = at_either_end(value_ends(tied, ["city", "product"], "price"), "city")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = pair_extremes(marked, "city", ["product"])
        by_task = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(by_task) == 1_000_000
    assert len(by_task) >= 5 and max(by_task) < 400_000


def test_a_run_of_all_reports_reads_each_price_once(spark, tmp_path):
    inputs = report_inputs(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = inputs.prices.count()
    inputs.prices = inputs.prices.mapInArrow(counted, inputs.prices.schema)
    assert run_reports(spark, inputs, str(tmp_path / "reports")).count() == 3
    assert read.value == rows
