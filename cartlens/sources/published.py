"""Sets of tables that are replaced together.

Each set is written to a folder of its own. A one-row entry in the ``_published`` table then makes it
the current one, so readers see either the old set or the new one, whole. A job that stops midway
leaves an unpublished folder that nobody reads. Earlier sets stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlens.sources.files import matching_paths

ENTRY = "number long, folder string, note string"


def entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a ledger table; none if it doesn't exist yet."""
    if matching_paths(spark, f"{path}/part-*"):
        return spark.read.schema(ENTRY).parquet(path)
    return spark.createDataFrame([], ENTRY)


def record(spark: SparkSession, path: str, folder: str, note: str = "") -> None:
    """Add an entry to a ledger table; Spark's commit of its one file makes it visible."""
    number = entries(spark, path).count() + 1
    spark.createDataFrame([(number, folder, note)], ENTRY).coalesce(1).write.mode("append").parquet(path)


def new_set(root: str) -> str:
    """Folder for the tables of a new set."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str, note: str = "") -> None:
    """Make the tables in ``folder`` the current set of ``root``."""
    record(spark, f"{root.rstrip('/')}/_published", folder.rsplit("/", 1)[-1], note)


def current(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Folder and note of the current set, or ``None`` before the first one."""
    last = entries(spark, f"{root.rstrip('/')}/_published").orderBy("number", ascending=False).first()
    return last and (f"{root.rstrip('/')}/{last['folder']}", last["note"])


def stored_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, with its own column types."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(T.StructType(df.schema.fields)).parquet(path)
