"""Keep the star schema current while deliveries arrive.

Every drop (a folder of CSV files) is merged once, in ascending folder name: its typed rows are added
to the logs, tables partitioned by drop that are never rewritten, and the drop is then recorded as
merged. So a merge costs what the drop holds, however much came before. What is current follows from
the logs: of an order, a product, an aisle or a department the rows of the last drop that holds it,
and of a basket the lines that came with the order's last row.

After new drops the four model tables are built from the current tables and replace the earlier ones
together. A stop at any point loses nothing and repeats nothing: an unrecorded drop is written anew
over its own partition, and a model that doesn't cover all merged drops is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators.model import Model
from cartlens.plans.sinks import materialize_model
from cartlens.sources import published
from cartlens.sources.csv_files import delivered_files, read_typed, require_orders
from cartlens.sources.files import matching_paths
from cartlens.sources.schemas import STAGING_FILES
from cartlens.sources.tables import Staging, staging_from_dict

#: What a later drop's row replaces.
KEYS = {"stg_products": "product_id", "stg_aisles": "aisle_id", "stg_departments": "department_id"}


def drop_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the drop folders under ``root`` that hold any delivered file, ascending."""
    return sorted({path.rstrip("/").split("/")[-2] for base, _ in STAGING_FILES.values()
                   for path in delivered_files(spark, root, base)})


def merged_drops(spark: SparkSession, target: str) -> set[str]:
    """Names of the drops merged so far: one short entry for each."""
    return {r["folder"] for r in published.entries(spark, f"{target.rstrip('/')}/_merged").collect()}


def merge_drop(spark: SparkSession, root: str, drop: str, target: str) -> None:
    """Add one drop's rows to the logs, then record it as merged."""
    out = target.rstrip("/")
    for table, (base, schema) in STAGING_FILES.items():
        path = f"{root.rstrip('/')}/{drop}/{base}"
        files = matching_paths(spark, path) + matching_paths(spark, f"{path}.gz")
        if files:
            # What an earlier, unrecorded attempt left in this partition is replaced.
            read_typed(spark, files, schema).write.mode("overwrite").parquet(f"{out}/logs/{table}/drop={drop}")
    published.record(spark, f"{out}/_merged", drop)


def logged(spark: SparkSession, target: str, table: str, drops: set[str]) -> DataFrame:
    """All rows of merged drops for one staging table, each with its ``drop``."""
    schema = STAGING_FILES[table][1]
    path = f"{target.rstrip('/')}/logs/{table}"
    kept = T.StructType([*schema.fields, T.StructField("drop", T.StringType())])
    if not matching_paths(spark, f"{path}/drop=*"):
        return spark.createDataFrame([], kept)
    return spark.read.schema(kept).parquet(path).where(F.col("drop").isin(sorted(drops)))


def last_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows of the last drop that holds their key; repeats within a drop stay."""
    last = rows.groupBy(key).agg(F.max("drop").alias("drop"))
    return rows.join(last.withColumnRenamed(key, "last_key").withColumnRenamed("drop", "last_drop"),
                     F.col(key).eqNullSafe(F.col("last_key")) & (F.col("drop") == F.col("last_drop"))).drop("last_key", "last_drop")


def current_tables(spark: SparkSession, target: str) -> Staging:
    """The staging tables as the merged drops leave them."""
    drops = merged_drops(spark, target)
    rows = {table: logged(spark, target, table, drops) for table in STAGING_FILES}
    last = rows["stg_orders"].groupBy("order_id").agg(F.max("drop").alias("drop"))
    found = {table: last_rows(rows[table], key) for table, key in KEYS.items()}
    found["stg_orders"] = last_rows(rows["stg_orders"], "order_id")
    for table in ("stg_order_products_prior", "stg_order_products_train"):
        found[table] = rows[table].join(last, ["order_id", "drop"], "left_semi")
    return staging_from_dict({table: df.select(*[f.name for f in STAGING_FILES[table][1].fields])
                              for table, df in found.items()})


def refresh_model(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Merge the drops under ``root`` that ``target`` doesn't hold yet, one after another, and return
    the four model tables, stored and current.

    Fails before reading if no drop has an orders.csv, and on any unparsable value; the drops before
    the faulty one stay merged."""
    require_orders(spark, root)
    done = merged_drops(spark, target)
    for drop in drop_names(spark, root):
        if drop not in done:
            merge_drop(spark, root, drop, target)
    return current_model(spark, target)


def current_model(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The model tables over all merged drops, built if the stored ones don't cover them."""
    models = f"{target.rstrip('/')}/models"
    covered = str(len(merged_drops(spark, target)))
    found = published.current(spark, models)
    if found is None or found[1] != covered:
        folder = published.new_set(models)
        materialize_model(Model(current_tables(spark, target)), folder)
        published.publish(spark, models, folder, covered)
        found = published.current(spark, models)
    names = ("dim_product", "dim_time", "fact_order_lines", "dim_customer")
    return {name: spark.read.parquet(f"{found[0]}/{name}") for name in names}
