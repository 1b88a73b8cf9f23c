"""Python workers that import this package."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

_ROOT = str(Path(__file__).resolve().parents[2])

# Texts are sent to workers in batches. Their default limit is a number of rows, which says little about the memory they take.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> SparkSession:
    """Let workers get at most some 4 MB of rows at once, unless the session has a limit of its own."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    return spark


def use_package(spark: SparkSession) -> SparkSession:
    """Let workers look for the package where the calling process found it.

    This serves runs on one machine and clusters that mount the code at one
    path; elsewhere the package is installed or sent with ``--py-files``.
    """
    env = spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if _ROOT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, paths)])
    return spark
