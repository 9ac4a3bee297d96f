"""Publish every accident report from one scan of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import report_suite as S
from roadrisk.plans.common import output_dir
from roadrisk.session import checkpoint
from roadrisk.sources.tables import accidents


def write_reports(table: DataFrame, path: str) -> None:
    """One comma-separated file per report under ``path/report=<name>``, with its own header, rows in published order.

    ``table`` is the small long table.  One write job serves every report:
    lines are hash-partitioned by report, so each report is one task and one
    file, and sorted by report and line, an order the partitioned writer
    keeps.  Earlier files are replaced.  A report without rows has only its
    header.
    """
    (S.report_lines(table).repartition("report").sortWithinPartitions("report", "line_no").drop("line_no")
     .write.mode("overwrite").partitionBy("report").text(path))


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """The published files as lines (report, line_no, text); a record with a line break inside is one line."""
    return S.split_records(spark.read.schema("value string, report string").text(path, wholetext=True))


def _publish(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    agg = checkpoint(S.report_aggregate(accidents(spark, data_dir)))
    table = checkpoint(S.report_table(agg))
    write_reports(table, path)
    return table


def report_suite(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All reports of ``accident_raw`` as one long table, also written one file per report."""
    table = _publish(spark, data_dir, out or output_dir(spark, "report_suite", data_dir))
    return table.orderBy(F.array_position(F.array(*[F.lit(r) for r in S.REPORTS]), F.col("report")),
                         "ord").select("report", "key1", "key2", "num_accidents")


def report_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish every accident report as its own file and return the lines that readers of the files get."""
    path = out or output_dir(spark, "report_files", data_dir)
    _publish(spark, data_dir, path)
    return read_report_files(spark, path)
