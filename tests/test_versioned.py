"""Versioned tables: writers side by side, results that outlive a rerun, and removal of old versions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from lodgekit.sources import versioned


def test_two_writers_never_take_one_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with ThreadPoolExecutor(6) as pool:
        jobs = [pool.submit(versioned.commit_new_version, spark, path, spark.range(n)) for n in range(1, 13)]
        counts = sorted(job.result().count() for job in jobs)
    assert counts == list(range(1, 13))  # every result is still there
    assert versioned.latest_commit(spark, path) == (12, None)
    assert len(versioned.old_versions(spark, path, keep=0)) == 12


def test_a_merge_into_an_outdated_version_is_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    versioned.commit_new_version(spark, path, spark.range(1), based_on=0)
    version, table = versioned.read_version(spark, path)
    versioned.commit_new_version(spark, path, spark.range(2), datetime(2024, 5, 1, 12), based_on=version)
    with pytest.raises(versioned.VersionConflict):
        versioned.commit_new_version(spark, path, table, based_on=version)
    assert versioned.latest_commit(spark, path) == (2, datetime(2024, 5, 1, 12))
    assert versioned.read_latest(spark, path).count() == 2
    assert len([p for p in (tmp_path / "table").iterdir() if p.name.startswith("data-")]) == 2


def test_a_commit_that_was_never_finished_is_passed_over(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    versioned.commit_new_version(spark, path, spark.range(3))
    assert versioned._take(spark, path, 2) and not versioned._take(spark, path, 2)
    assert versioned.read_version(spark, path)[0] == 1
    with pytest.raises(versioned.VersionConflict):  # it may still be finished
        versioned.commit_new_version(spark, path, spark.range(4), based_on=1)
    monkeypatch.setattr(versioned, "ABANDONED_SECONDS", 0)
    versioned.commit_new_version(spark, path, spark.range(4), based_on=1)
    assert versioned.latest_commit(spark, path)[0] == 3


def test_only_own_old_versions_are_removed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    versioned.commit_new_version(spark, path, spark.range(1))
    foreign = versioned.old_versions(spark, path, keep=0)
    monkeypatch.setattr(versioned, "_own_folders", type(versioned._own_folders)(set))  # as after a restart
    for n in (2, 3, 4):
        versioned.commit_new_version(spark, path, spark.range(n))
    assert len(versioned.drop_old_versions(spark, path, keep=2)) == 1
    assert versioned.read_latest(spark, path).count() == 4
    left = {p.name for p in (tmp_path / "table").iterdir() if p.name.startswith("data-")}
    assert len(left) == 3 and set(foreign) <= left
