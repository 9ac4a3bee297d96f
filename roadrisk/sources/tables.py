"""Reading the stored input tables.

Every table is read with ``spark.read`` so that Catalyst prunes columns and
pushes filters into the scan.  Raw accident records can also come as the
headered CSV export; its columns are bound by position to the declared
46-column schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.schema import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of a stored table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table by name."""
    return spark.read.parquet(table_path(root, name))


def read_accidents(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Raw accident records under the declared 46-column schema.

    ``fmt='csv'`` reads the headered export: fields are bound by position, an
    unparsable field becomes NULL, and names become snake_case.  Quotes inside
    a field are doubled.  ``multi_line`` allows line breaks inside fields, at
    the price of one task per file.
    """
    if fmt == "csv":
        df = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("escape", '"').option("multiLine", multi_line)
              .schema(ACCIDENT_SCHEMA).csv(path))
    else:
        df = spark.read.parquet(path)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCIDENT_SCHEMA])
    return df.toDF(*ACCIDENT_COLUMNS)


def accidents(spark: SparkSession, root: str) -> DataFrame:
    """The ``accident_raw`` table of a data folder."""
    return read_accidents(spark, table_path(root, "accident_raw"))
