"""Quoted files with line breaks, cut at many places, against Spark's own one-task reader."""

from __future__ import annotations

import random

import pytest

from pricepulse.schemas import CITIES
from pricepulse.sources import UnpairedQuotesError, read_quoted

QUOTING = {"quote": '"', "escape": '"'}


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_file(path, seed: int, end: str) -> None:
    """Names made up for this test: quotes, separators, and line breaks up to several blocks long."""
    draw = random.Random(seed)
    lines = []
    for number in range(300):
        name = "".join(draw.choice(["a", "b", " ", "é", '""', ";", "\n", "\n\n", "\r\n"]) for _ in range(draw.randrange(12)))
        if number in (50, 51, 200):
            name += "long\n" * 500
        lines.append(f'"{name}x";{number}' if draw.random() < 0.7 else f"plain {number};{number};more")
        if draw.random() < 0.05:
            lines.append("")
    path.write_bytes(end.join(lines).encode() + (b"" if seed % 2 else end.encode()))


def test_a_file_is_read_by_several_tasks(spark, tmp_path, small_blocks):
    made_up_file(tmp_path / "one.csv", 1, "\n")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    assert read_quoted(spark, str(tmp_path / "one.csv"), CITIES).count() == 300


def test_unpaired_quotes_are_an_error(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('"a";1\n5" pipe;2\n', encoding="utf-8")
    with pytest.raises(UnpairedQuotesError, match="bad.csv"):
        read_quoted(spark, str(tmp_path), CITIES)


def test_empty_folder_content(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    assert read_quoted(spark, str(tmp_path), CITIES).count() == 0


def test_lines_are_not_stored_again_where_no_field_holds_a_line_break(spark, tmp_path, monkeypatch):
    from pricepulse.sources import quoted
    stored = []
    store = quoted.stored
    monkeypatch.setattr(quoted, "stored", lambda df, purpose: (stored.append(purpose), store(df, purpose))[1])
    (tmp_path / "names.csv").write_bytes(b'"a;""b""";1\r\n\r\nplain;2\r\n')
    assert sorted(tuple(r) for r in read_quoted(spark, str(tmp_path), CITIES).collect()) == [('a;"b"', 1), ("plain", 2)]
    assert stored == []
    (tmp_path / "names.csv").write_bytes(b'"a\nb";1\nplain;2\n')
    assert sorted(tuple(r) for r in read_quoted(spark, str(tmp_path), CITIES).collect()) == [("a\nb", 1), ("plain", 2)]
    assert stored == ["records"]
