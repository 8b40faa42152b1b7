"""Shop join queries checked against plain-Python versions of the line rules."""

from __future__ import annotations

from collections import Counter

import pytest

from pricepulse import jobs
from tests.conftest import data_dir

SPACE = " \t\n\x0b\x0c\r"


def parse(line, sep):
    stripped = line.strip(SPACE)
    if sep not in stripped:
        return None
    fields = stripped.split(sep)
    key_text = fields[0].strip(SPACE)
    digits = key_text[1:] if key_text[:1] in "+-" else key_text
    if not digits.isascii() or not digits.isdigit():
        return None
    key = int(key_text)
    if not -(2 ** 63) <= key < 2 ** 63:
        return None
    value = fields[1].rstrip(SPACE)
    if value == "" or (sep == ";" and "\t" in value):
        return None
    return key, value


def good_lines(spark, folder, table, sep):
    rows = spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").collect()
    return [p for p in (parse(r["line"], sep) for r in rows) if p is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_matches_python_rules(spark, folder):
    prices = good_lines(spark, folder, "shop_price_lines", ";")
    products = good_lines(spark, folder, "shop_product_lines", "\t")
    by_key = {}
    for key, product in products:
        by_key.setdefault(key, []).append(product)
    expected = Counter((key, price, product) for key, price in prices for product in by_key.get(key, []))
    got = Counter(tuple(r) for r in jobs.shop_join_lenient(spark, data_dir(folder)).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_is_the_first_ten_in_key_text_order(spark, folder):
    joined = [tuple(r) for r in jobs.shop_join_lenient(spark, data_dir(folder)).collect()]
    keys = sorted(str(k) for k, _, _ in joined)[:10]
    preview = [tuple(r) for r in jobs.shop_join_preview(spark, data_dir(folder)).collect()]
    assert [str(k) for k, _, _ in preview] == keys
    assert not Counter(preview) - Counter(joined)
