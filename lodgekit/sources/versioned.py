"""A directory of immutable table versions with a commit log.

A write goes to a data folder of its own and becomes a version when its commit file, named by the version
number, is created.  Only one writer can create a file of that name, so two writers never take the same
version, and a writer whose result builds on an older version than the newest is refused.  A job that
stops before its commit leaves the previous version in place.  Readers see the newest committed version,
and what they read stays as it is, however often the table is written again.

Old versions are removed only on request (:func:`drop_old_versions`), and only those that this process wrote:
whether anybody still reads the others is for their owner to say (:func:`old_versions` lists them).
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections import defaultdict
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# An empty commit file this old is what a stopped writer left; younger ones are still being filled.
ABANDONED_SECONDS = 60

# Data folders written by this process, by table path.
_own_folders: dict[str, set[str]] = defaultdict(set)


class VersionConflict(RuntimeError):
    """Another writer committed a version after the one this result builds on."""


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its path object."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def source_key(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short key for a source table as it now stands: its address, time of change and size.

    Tables and models derived from a source are kept under its key, so sources never mix and
    a changed source is derived anew.
    """
    system, path = _located(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    status = system.getFileStatus(path)
    state = (str(status.getPath()), status.getModificationTime(), system.getContentSummary(path).getLength())
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def _versions(spark: SparkSession, path: str) -> dict[int, dict | None]:
    """Every version number taken, newest first, with its commit; None while it is being written."""
    system, log = _located(spark, f"{path}/_commits")
    if not system.exists(log):
        return {}
    files = {int(f.getPath().getName()): f for f in system.listStatus(log) if f.getPath().getName().isdigit()}
    found: dict[int, dict | None] = {}
    for number in sorted(files, reverse=True):
        stream = system.open(files[number].getPath())
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("}"):
            found[number] = json.loads(text)
        elif time.time() - files[number].getModificationTime() / 1000 < ABANDONED_SECONDS:
            found[number] = None
    return found


def _newest(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    return next(((n, commit) for n, commit in _versions(spark, path).items() if commit), (0, None))


def latest_commit(spark: SparkSession, path: str) -> tuple[int, datetime | None]:
    """``(version, high_water)`` of the newest committed version, or ``(0, None)``."""
    version, commit = _newest(spark, path)
    mark = commit and commit["high_water"]
    return version, datetime.fromisoformat(mark) if mark else None


def read_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The newest committed version with its number, or ``(0, None)``."""
    version, commit = _newest(spark, path)
    return version, spark.read.parquet(f"{path}/{commit['folder']}") if commit else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    return read_version(spark, path)[1]


def _take(spark: SparkSession, path: str, version: int) -> bool:
    """Create the commit file of ``version``; False if another writer was first."""
    system, target = _located(spark, f"{path}/_commits/{version:010d}")
    system.mkdirs(target.getParent())
    if system.getUri().getScheme() == "file":
        # The local file system of Hadoop looks before it creates; the JVM does both at once.
        return spark._jvm.java.io.File(target.toUri().getPath()).createNewFile()
    try:
        system.create(target, False).close()
    except Py4JJavaError:
        if system.exists(target):
            return False
        raise
    return True


def commit_new_version(
    spark: SparkSession,
    path: str,
    df: DataFrame,
    high_water: datetime | None = None,
    based_on: int | None = None,
) -> DataFrame:
    """Write ``df`` as the next version and return the written table.

    ``based_on`` is the version that ``df`` was derived from, for tables that are merged into rather than
    replaced: if there is a newer one by now, nothing is committed and :class:`VersionConflict` is raised.
    """
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    _own_folders[path].add(folder)
    while True:
        taken = _versions(spark, path)
        if based_on is not None and max(taken, default=0) > based_on:
            _remove(spark, path, folder)
            raise VersionConflict(f"{path} has moved on from version {based_on}.")
        system, log = _located(spark, f"{path}/_commits")
        names = [f.getPath().getName() for f in system.listStatus(log)] if system.exists(log) else []
        version = max((int(n) for n in names if n.isdigit()), default=0) + 1
        if _take(spark, path, version):
            break
    commit = {"folder": folder, "high_water": high_water.isoformat() if high_water else None}
    system, target = _located(spark, f"{path}/_commits/{version:010d}")
    stream = system.create(target, True)
    try:
        stream.write(json.dumps(commit).encode())
    finally:
        stream.close()
    return spark.read.parquet(f"{path}/{folder}")


def old_versions(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Data folders still there of all versions but the newest ``keep``."""
    system, table = _located(spark, path)
    there = {f.getPath().getName() for f in system.listStatus(table)} if system.exists(table) else set()
    committed = [commit["folder"] for commit in _versions(spark, path).values() if commit]
    return [folder for folder in committed[keep:] if folder in there]


def drop_old_versions(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Remove the old versions that this process wrote and return their folders.

    Call it where nothing reads them any more, such as between the batches of a stream.
    """
    dropped = [folder for folder in old_versions(spark, path, keep) if folder in _own_folders[path]]
    for folder in dropped:
        _remove(spark, path, folder)
    return dropped


def _remove(spark: SparkSession, path: str, folder: str) -> None:
    """Delete a data folder that this process wrote."""
    _own_folders[path].remove(folder)
    system, target = _located(spark, f"{path}/{folder}")
    system.delete(target, True)
