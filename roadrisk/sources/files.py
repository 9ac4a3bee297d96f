"""Reading the CSV and text exports the jobs can start from, and writing feature tables.

Every reader declares its columns, so no pass over the data is spent on
schema inference, and reads many files or a whole folder as one table in
one scan.  A field that does not parse becomes NULL instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.time import parse_local_time
from roadrisk.schema import EXAMPLE_SCHEMA, WEATHER_FIELDS

# Character set of the exported example files.
EXAMPLE_ENCODING = "ISO-8859-1"


def read_coordinates(spark: SparkSession, paths: str | list[str], lat: str = "Start_Lat",
                     lng: str = "Start_Lng") -> DataFrame:
    """Start coordinates of headered accident CSV parts as ``start_lat``, ``start_lng`` (doubles).

    Only the two named columns are kept; unreadable numbers become NULL.
    """
    df = spark.read.option("header", True).csv(paths)
    return df.select(F.col(f"`{lat}`").try_cast("double").alias("start_lat"),
                     F.col(f"`{lng}`").try_cast("double").alias("start_lng"))


def read_labelled(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headered Latin-1 CSV files of labelled site-hours under the example layout.

    Fields are bound by position.  ``time`` stays text: label-0 files write
    ``yyyy-MM-dd HH:mm:ss`` and label-1 files ``M/d/yyyy H:mm``, and the
    feature jobs read both shapes.
    """
    return (spark.read.option("header", True).option("encoding", EXAMPLE_ENCODING)
            .option("mode", "PERMISSIVE").schema(EXAMPLE_SCHEMA).csv(paths))


def read_weather(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headered observation CSV files as the 12-column weather table, ``obs_time`` parsed.

    Fields are bound by position; an observation time that is not an exact
    ``yyyy-MM-dd HH:mm:ss`` becomes NULL.
    """
    text_schema = ", ".join(f"{n} {'string' if n == 'obs_time' else t.simpleString()}"
                            for n, t in WEATHER_FIELDS)
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").schema(text_schema).csv(paths)
    return df.withColumn("obs_time", parse_local_time("obs_time"))


def read_zip_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of ZIP text files as ``(line_no, line)``, the input of the ZIP lookup.

    ``line_no`` grows with the position of a line in its file (the numbers
    are not consecutive), so "a later line wins" holds without a global sort.
    """
    return spark.read.text(paths).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))


def sequence_rows(seqs: DataFrame, key: list[str]) -> DataFrame:
    """Sequences in long form: one row per step with ``step`` (0 oldest), its features and the label."""
    others = [c for c in seqs.columns if c not in (*key, "steps")]
    return (seqs.select(*key, F.posexplode("steps").alias("step", "s"), *others)
            .select(*key, "step", "s.*", *others))


def write_features(df: DataFrame, path: str, fmt: str = "parquet", key: list[str] | None = None) -> None:
    """Replace the feature table at ``path``.

    Parquet keeps nested sequence steps as they are.  CSV holds no arrays, so
    a table with a ``steps`` column goes out in long form (one row per step,
    identified by ``key`` and ``step``).
    """
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        flat = sequence_rows(df, key or []) if "steps" in df.columns else df
        flat.write.mode("overwrite").option("header", True).csv(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
