"""With every broadcast refused, the shuffled-join plans give the same results."""

from __future__ import annotations

from collections import Counter

import pytest

from pricepulse import jobs
from pricepulse.operators import joins
from tests.conftest import data_dir

QUERIES = ["price_stats", "city_demographics", "city_price_extremes_all", "city_cheapest_products",
           "cities_without_residents", "input_quality_report", "watched_product_coverage"]


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture()
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", QUERIES)
def test_shuffled_plans_agree(spark, name, request):
    folder = data_dir("odd")
    expected = bag(getattr(jobs, name)(spark, folder))
    request.getfixturevalue("no_broadcasts")
    df = getattr(jobs, name)(spark, folder)
    assert bag(df) == expected


def test_refused_broadcasts_become_shuffled_joins(spark, capsys, no_broadcasts):
    from pricepulse.sources import Tables
    plan_of = Tables(spark, data_dir("odd"))
    capsys.readouterr()
    jobs.demographics_report(plan_of).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
