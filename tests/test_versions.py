"""The current version of a target, found without listing it."""

from __future__ import annotations

import pytest

from pricepulse.sources import latest_version, publish_version, versions


def test_the_last_published_version_counts(spark, tmp_path):
    target = str(tmp_path / "report")
    assert latest_version(spark, target) is None
    for number in range(1, 12):
        publish_version(spark, f"{target}/run-é{number}/")
        assert latest_version(spark, f"{target}/") == f"{target}/run-é{number}"


@pytest.mark.parametrize("count", [10, 10_000])
def test_few_looks_find_it_among_many(spark, tmp_path, monkeypatch, count):
    folder = tmp_path / "_current"
    folder.mkdir()
    for number in range(1, count + 1):
        (folder / str(number)).write_text(f"run-{number}")
    looks = []
    exists = versions._Entries._exists
    monkeypatch.setattr(versions._Entries, "_exists", lambda self, number: looks.append(number) or exists(self, number))
    assert latest_version(spark, str(tmp_path)) == f"{tmp_path}/run-{count}"
    assert len(looks) < 30


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    publish_version(spark, f"{tmp_path}/run-1")
    (tmp_path / "_current" / ".unfinished").write_text("run-")
    (tmp_path / "run-2").mkdir()
    assert latest_version(spark, str(tmp_path)) == f"{tmp_path}/run-1"
