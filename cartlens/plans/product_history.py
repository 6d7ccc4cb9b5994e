"""Every version of each product as deliveries rename or move it, with its sales under each version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.plans.refresh import current_tables, drop_names, logged, merge_drop, merged_drops
from cartlens.sources.csv_files import delivery_file_name, require_orders
from cartlens.sources.files import matching_paths
from cartlens.sources.schemas import PRODUCTS

VALUES = ("product_name", "aisle_id", "department_id")


def delivered_products(spark: SparkSession, root: str) -> DataFrame:
    """``product_id``, its values and ``drop`` for every products.csv; of a repeated id the file's last line."""
    base = f"{root.rstrip('/')}/*/products.csv"
    files = matching_paths(spark, base) + matching_paths(spark, f"{base}.gz")
    if not files:
        return spark.createDataFrame([], PRODUCTS).withColumn("drop", F.lit(""))
    rows = spark.read.schema(PRODUCTS).csv(files, header=True, escape='"', mode="FAILFAST")
    # Tasks read a file block by block and each block in line order.
    line = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    name = F.nullif(F.col("product_name"), F.lit("")).alias("product_name")
    drop = F.split_part(delivery_file_name(F.col("_metadata.file_path")), F.lit("/"), F.lit(1))
    rows = rows.select("product_id", F.struct(name, "aisle_id", "department_id").alias("values"), line.alias("line"), drop.alias("drop"))
    return rows.groupBy("product_id", "drop").agg(F.max_by("values", "line").alias("values")).select("product_id", "values.*", "drop")


def product_versions(delivered: DataFrame, drops: list[str]) -> DataFrame:
    """One row per version: ``product_id, version``, its values, ``first_drop`` and ``last_drop``, the last
    of ``drops`` before the next version (NULL for the current one). Text compares exactly, NULL equals NULL."""
    history = Window.partitionBy("product_id").orderBy("drop")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(history)) for c in VALUES])
    starts = (delivered.withColumn("starts", ~same | (F.row_number().over(history) == 1)).where("starts")
              .select("product_id", F.row_number().over(history).alias("version"), *VALUES, F.col("drop").alias("first_drop"),
                      F.lead("drop").over(history).alias("next_drop")))
    before = delivered.sparkSession.createDataFrame(list(zip(drops[1:], drops)), "next_drop string, last_drop string")
    return starts.join(F.broadcast(before), "next_drop", "left").drop("next_drop")


def catalogue_change_impact(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Each product version with the ``orders`` that hold the product among those first delivered while it
    was valid, and their share of all such orders (``order_share``, NULL without any).

    Drops are merged into the logs below ``target`` once each, as a model refresh does; an order's basket
    is its current one. The versions are stored at ``target/product_history``.
    """
    require_orders(spark, root)
    drops = drop_names(spark, root)
    done = merged_drops(spark, target)
    for drop in drops:
        if drop not in done:
            merge_drop(spark, root, drop, target)
    path = f"{target.rstrip('/')}/product_history"
    product_versions(delivered_products(spark, root), drops).write.mode("overwrite").parquet(path)
    versions = spark.read.parquet(path)

    first = logged(spark, target, "stg_orders", set(drops)).groupBy("order_id").agg(F.min("drop").alias("drop"))
    now = current_tables(spark, target)
    held = now.prior.select("order_id", "product_id").unionByName(now.train.select("order_id", "product_id")).distinct()
    # One row per product and drop, and one per drop: small whatever the number of orders.
    sold = held.join(first.hint("merge"), "order_id").groupBy("product_id", "drop").agg(F.count(F.lit(1)).alias("orders"))
    placed = {r["drop"]: r["n"] for r in first.groupBy("drop").agg(F.count(F.lit(1)).alias("n")).collect()}
    so_far, running = [], 0
    for drop in drops:
        so_far.append((drop, running, running + placed.get(drop, 0)))
        running = so_far[-1][2]
    counts = spark.createDataFrame(so_far, "drop string, before long, until long")
    starts = F.broadcast(counts.select(F.col("drop").alias("first_drop"), "before"))
    ends = F.broadcast(counts.select(F.col("drop").alias("last_drop"), "until"))
    during = (F.col("drop") >= F.col("first_drop")) & (F.col("last_drop").isNull() | (F.col("drop") <= F.col("last_drop")))
    keys = ["product_id", "version", *VALUES, "first_drop", "last_drop"]
    found = (versions.join(sold, "product_id", "left").groupBy(*keys)
             .agg(F.coalesce(F.sum(F.when(during, F.col("orders"))), F.lit(0)).alias("orders")))
    everyone = F.coalesce("until", F.lit(running)) - F.col("before")
    return (found.join(starts, "first_drop").join(ends, "last_drop", "left")
            .select(*keys, "orders", F.try_divide(F.col("orders").cast("double"), everyone.cast("double")).alias("order_share")))
