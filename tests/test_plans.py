"""Physical plans: no Python evaluation or nested-loop joins in the core reports,
pruned scans, and the large tables joined only against broadcast sides."""

from __future__ import annotations

import re

import pytest

from pricepulse import jobs
from pricepulse.plans import prices
from pricepulse.sources import Tables
from tests.conftest import data_dir

CORE = ["city_price_extremes_all", "shop_join_lenient", "above_mean_prices", "city_residents",
        "input_quality_report", "city_demographics_all", "watched_product_coverage"]


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, capsys, name):
    plan = formatted_plan(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys)
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan


def scans(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: [^\n]*", plan, flags=re.S)


def demographics_plan(spark, capsys) -> str:
    return formatted_plan(jobs.demographics_report(Tables(spark, data_dir("sf0.01"))), capsys)


def test_report_plans_stay_in_the_jvm(spark, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    for df in [prices.price_stats(t.prices, t.watchlist), jobs.demographics_report(t)]:
        plan = formatted_plan(df, capsys)
        for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert node not in plan


def test_demography_reads_only_the_columns_it_needs(spark, capsys):
    plan = demographics_plan(spark, capsys)
    users = [s for s in scans(plan) if "users.parquet" in s]
    assert users and all("ReadSchema: struct<birth_date:bigint,gender:smallint,id_location:bigint>" in s
                         for s in users)
    assert all("IsNotNull(id_location)" in s for s in users)


def test_large_tables_are_not_shuffled_for_joins(spark, capsys):
    plan = demographics_plan(spark, capsys)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_price_stats_scans_prices_once(spark, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    plan = formatted_plan(prices.price_stats(t.prices, t.watchlist), capsys)
    assert sum("prices.parquet" in s for s in scans(plan)) == 1
