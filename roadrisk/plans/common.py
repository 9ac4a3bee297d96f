"""Helpers shared by the jobs: output locations and run logging."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession

from roadrisk.session import work_dir

log = logging.getLogger("roadrisk")


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Default output folder of ``job`` for the input folder ``data_dir``.

    It lies under the shared checkpoint folder and is keyed by the input,
    so reruns on the same input replace their own earlier output.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, job, tag)
