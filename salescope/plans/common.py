"""Shared pieces of the query plans."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession

from salescope.config import work_path
from salescope.sources.warehouse import Warehouse, load_warehouse

log = logging.getLogger("salescope")


def warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """The seven raw tables under ``base_dir``."""
    return load_warehouse(spark, base_dir)


def output_path(spark: SparkSession, job: str, base_dir: str, *parts: str) -> str:
    """Where ``job`` writes its output for the warehouse at ``base_dir``.

    Output lives under the shared checkpoint folder, one folder per job and
    input warehouse, so that reruns over the same input replace their own
    earlier output and different inputs never mix.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag, *parts)
