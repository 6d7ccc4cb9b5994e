"""Load contract: required columns and maximum string lengths.

Readers do not enforce NOT NULL or VARCHAR(n), so the contract is a filter. Each row gets the
first rule it breaks (``NULL``: it meets the contract); kept and rejected rows are written in one
pass, split into two folders by that outcome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.schemas import MAX_LENGTH, NULLABLE


def failed_rule(df: DataFrame, nullable=NULLABLE, max_length=MAX_LENGTH) -> Column:
    """The first broken rule of a row, as ``not_null:<col>`` or ``max_length:<col>``, else NULL.

    Lengths are counted in characters, without trimming or normalisation.
    """
    checks = []
    for c in df.columns:
        if c not in nullable:
            checks.append((F.col(c).isNull(), f"not_null:{c}"))
    for c in df.columns:
        if c in max_length:
            checks.append((F.char_length(F.col(c)) > max_length[c], f"max_length:{c}"))
    if not checks:
        return F.lit(None).cast("string")
    out = None
    for cond, label in checks:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def split_by_contract(df: DataFrame) -> DataFrame:
    """``df`` with a ``failed_rule`` column (NULL for rows meeting the contract)."""
    return df.withColumn("failed_rule", failed_rule(df))


def enforce_contract(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table's kept rows to ``target/<table>/kept`` and its rejects, with the failed
    rule, to ``target/<table>/rejected``; return ``tbl, rows_kept, rows_rejected``."""
    spark = next(iter(tables.values())).sparkSession
    root = target.rstrip("/")
    parts = []
    for name, df in tables.items():
        judged = split_by_contract(df).withColumn(
            "outcome", F.when(F.col("failed_rule").isNull(), "kept").otherwise("rejected"))
        path = f"{root}/{name}"
        judged.write.mode("overwrite").partitionBy("outcome").parquet(path)
        stored = spark.read.schema(judged.schema).parquet(path)
        parts.append(stored.agg(
            F.lit(name).alias("tbl"),
            F.count_if(F.col("outcome") == "kept").alias("rows_kept"),
            F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"),
        ))
    return reduce(DataFrame.unionByName, parts)


def kept_rows(spark, target: str, table: str) -> DataFrame:
    """The rows of ``table`` that met the contract, without the bookkeeping columns."""
    return (spark.read.parquet(f"{target.rstrip('/')}/{table}")
            .where(F.col("outcome") == "kept").drop("outcome", "failed_rule"))
