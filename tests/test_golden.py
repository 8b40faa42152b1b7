"""The reports and the shop join on the small hand-made fixture."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pricepulse.plans import demography, extremes, prices, report_chain
from pricepulse.schemas import CITY_DEMOGRAPHICS, PRICE_STATS
from pricepulse.sources import  latest_version
from tests import fixture


@pytest.fixture(scope="module")
def inputs(spark):
    return fixture.report_inputs(spark)


def shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_price_stats(inputs):
    result = prices.price_stats(inputs.prices, inputs.watchlist)
    assert shape(result.schema) == shape(PRICE_STATS)
    assert bag(result) == Counter(fixture.PRICE_STATS)


def qualifying(inputs):
    stats = prices.price_stats(inputs.prices, inputs.watchlist)
    return prices.above_mean_cities(prices.above_mean_prices(inputs.prices, stats, inputs.watchlist))


def test_city_demographics(inputs):
    result = demography.city_demographics(qualifying(inputs), inputs.cities, inputs.city_bridge, inputs.users)
    assert shape(result.schema) == shape(CITY_DEMOGRAPHICS)
    assert bag(result) == Counter(fixture.CITY_DEMOGRAPHICS)


def test_city_price_extremes(inputs):
    demo = demography.city_demographics(qualifying(inputs), inputs.cities, inputs.city_bridge, inputs.users)
    result = extremes.city_price_extremes(demo, inputs.cities, inputs.prices, inputs.products)
    assert bag(result) == Counter(fixture.CITY_PRICE_EXTREMES)
    assert all(r["price_difference"] >= 0 for r in result.collect())


def test_ages_do_not_depend_on_time_zone(spark, inputs):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        west = bag(demography.user_ages(inputs.users))
        demo_west = bag(demography.city_demographics(qualifying(inputs), inputs.cities,
                                                     inputs.city_bridge, inputs.users))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert west == bag(demography.user_ages(inputs.users))
    assert demo_west == Counter(fixture.CITY_DEMOGRAPHICS)


def only_version(folder):
    versions = [d for d in os.listdir(folder) if d.startswith("run-")]
    assert len(versions) == 1
    return os.path.join(folder, versions[0])


def report_file_lines(spark, target):
    folder = latest_version(spark, target).removeprefix("file:")
    part = [f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".csv")]
    assert len(part) == 1
    with open(os.path.join(folder, part[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_resume_reuses_finished_reports_and_recomputes_after_a_partial_one(spark, inputs, tmp_path):
    out = str(tmp_path / "reports")
    report_chain.run_reports(spark, inputs, out).collect()
    again = {r["report"]: r["action"] for r in report_chain.run_reports(spark, inputs, out, reuse=True).collect()}
    assert set(again.values()) == {"reused"}
    # A stop in the middle of the second report leaves its version unpublished.
    os.remove(os.path.join(out, "city_demographics", "_current", "1"))
    resumed = {r["report"]: (r["action"], r["row_count"])
               for r in report_chain.run_reports(spark, inputs, out, reuse=True).collect()}
    assert resumed == {"price_stats": ("reused", 3), "city_demographics": ("recomputed", 4),
                       "city_price_extremes": ("recomputed", 5)}
    assert report_file_lines(spark, os.path.join(out, "city_demographics"))[1] == "Cedar;4;32;1;2;0.25;0.50"
    # Every write is a new version; nothing earlier was removed.
    assert len([name for name in os.listdir(os.path.join(out, "city_demographics")) if name.startswith("run-")]) == 2
