"""Time and place reports kept current while accident records arrive.

A record stands for one entry in each report it belongs to.  The stream
remembers the differing records of every id, whatever their age, so a record
delivered again adds nothing, and one that differs adds only the entries that
its id did not have.  After each micro-batch the new entries are added to the
last published counts and published as a snapshot of their own, named after
the batch; a batch that is repeated after a stop writes the same snapshot
again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.time import first_datetime, month_name, weekday_name
from roadrisk.operators.reports import COUNT
from roadrisk.schema import ACCIDENT_SCHEMA
from roadrisk.session import path_exists
from roadrisk.streaming.jobs import new_files, run_to_end

GROUP = ["report", "key1", "key2"]


#: What decides a record's report groups, besides its id.
RECORD = ["day", "hour", "severity", "state", "city", "county"]


def records(acc: DataFrame) -> DataFrame:
    """``id`` and the ``RECORD`` columns of accident records."""
    ts = first_datetime("start_time")
    return acc.select("id", F.to_date(ts).alias("day"), F.hour(ts).alias("hour"), "severity", "state", "city", "county")


def _entries(record: Callable[[str], Column]) -> Column:
    """The (report, key1, key2) of each report for the record whose columns ``record`` gives; a null key1 is no entry."""
    day = record("day")
    year, hour = F.year(day).cast("string"), record("hour").cast("string")
    month, weekday = month_name(F.month(day)), weekday_name(F.dayofweek(day))
    keys: dict[str, list[Column]] = {
        "count_by_year": [year], "count_by_month": [month], "count_by_year_month": [year, month],
        "count_by_weekday": [weekday], "count_by_year_weekday": [year, weekday],
        "count_by_hour": [hour], "count_by_year_hour": [year, hour],
        "count_by_severity": [record("severity").cast("string")],
        "count_by_state": [record("state")], "count_by_city": [record("city")], "count_by_county": [record("county")],
    }
    return F.array(*(F.struct(F.lit(name).alias("report"), own[0].alias("key1"),
                              (own[1] if len(own) > 1 else F.lit(None).cast("string")).alias("key2"))
                     for name, own in keys.items()))


def report_entries(acc: DataFrame) -> DataFrame:
    """One row (report, key1, key2, id) for each report group that an accident record belongs to."""
    return records(acc).select("id", F.inline(_entries(F.col))).where("key1 is not null").select(*GROUP, "id")


def new_entries(ids: DataFrame) -> DataFrame:
    """One row (report, key1, key2) for each entry that an id did not have before ``now``.

    ``records`` holds all differing records of the id, each with ``at``, the
    time of the batch that brought it.
    """
    def of_all(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda r: _entries(r.getField)))

    fresh, known = (F.filter("records", test) for test in (lambda r: r["at"] == F.col("now"), lambda r: r["at"] != F.col("now")))
    # Most ids have one record, all of whose entries are new.
    first = F.col("records")[0]
    entries = F.when(F.size("records") == 1, _entries(first.getField)).otherwise(F.array_except(of_all(fresh), of_all(known)))
    return ids.select(F.inline(entries)).where("key1 is not null")


def current_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The last complete snapshot under ``root``, or the last of those before a batch; None if there is none."""
    if not path_exists(spark, f"{root}/counts"):
        return None
    done = spark.read.schema(f"report string, key1 string, key2 string, {COUNT} bigint, batch bigint").parquet(f"{root}/counts")
    batches = [r[0] for r in done.select("batch").distinct().collect() if before is None or r[0] < before]
    for batch in sorted(batches, reverse=True):
        if path_exists(spark, f"{root}/counts/batch={batch}/_SUCCESS"):
            return done.where(F.col("batch") == batch).drop("batch")
    return None


def run_count_stream(spark: SparkSession, landing: str, root: str, pattern: str = "accident_raw*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Count every new accident file of ``landing`` into the reports and return the current counts.

    ``num_accidents`` is the number of distinct ids of a group.  Progress and
    known records are kept under ``root``, which a restart continues.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        added = new_entries(changed).groupBy(*GROUP).agg(F.count("*").alias(COUNT))
        last = current_counts(spark, root, before=batch_id)
        counts = added if last is None else added.unionByName(last).groupBy(*GROUP).agg(F.sum(COUNT).alias(COUNT))
        # The snapshot holds one row per group, and fewer files than the state has partitions.
        counts.coalesce(8).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    # Within a batch, current_timestamp is the batch's own time, also when it is repeated.
    found = records(new_files(spark, landing, pattern, ACCIDENT_SCHEMA, files_per_batch)).dropDuplicates(["id", *RECORD])
    by_id = (found.withColumn("at", F.current_timestamp()).groupBy("id")
             .agg(F.collect_set(F.struct("at", *RECORD)).alias("records")).withColumn("now", F.current_timestamp()))
    run_to_end(by_id.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
               .trigger(availableNow=True).start())
    counts = current_counts(spark, root)
    return spark.createDataFrame([], f"report string, key1 string, key2 string, {COUNT} bigint") if counts is None else counts
