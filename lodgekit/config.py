"""Where jobs keep the tables and models they write.

Jobs that persist output (cleansed tables, quarantines, fitted pipelines, stream state) write
under one shared folder that every executor can reach.  It is taken from the session:
``lodgekit.output.dir`` if set, else Spark's ``spark.checkpoint.dir`` (or the checkpoint folder
set on the SparkContext).  Only a ``local`` master, where driver and executors share one
machine, falls back to a fresh scratch folder (set as the checkpoint folder); on a cluster a
local folder would silently split the output across hosts, so the job fails instead.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "lodgekit.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint and spark.sparkContext.master.startswith("local"):
        checkpoint = tempfile.mkdtemp(prefix="lodgekit-")
        spark.sparkContext.setCheckpointDir(checkpoint)
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or lodgekit.output.dir) "
            "to a folder every executor can reach."
        )
    return checkpoint.rstrip("/") + "/lodgekit"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])
