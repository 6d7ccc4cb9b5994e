"""Operational KPIs over the basket-line fact.

Most measures count distinct orders. Because the fact is partitioned by ``order_id``, each
report first rolls lines up to one row per (group, order) where the fact already sits, with no
shuffle; a distinct order count is then a plain row count, and the next aggregation shuffles
only map-side partial sums. Distinct products or buyers add one level keyed by (group, value),
so a very popular product or department is spread over many tasks, and every report reads the
fact once (see :func:`group_rollup`).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.bands import day_name, time_slot
from cartlens.functions.ratios import exact_sum, percent, rounded_ratio
from cartlens.operators.model import PRODUCT_KEYS


def order_rollup(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, order_id) with line count and reorder-flag sums.

    ``r_sum`` adds the non-NULL flags (a 2 adds 2), ``r_n`` counts them and ``r_ones`` counts
    flags equal to 1.
    """
    return fact.groupBy(*keys, "order_id").agg(*_line_sums())


def _line_sums():
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("r_sum"),
        F.count("reordered").alias("r_n"),
        F.count_if(F.col("reordered") == 1).alias("r_ones"),
    ]


def _merged_sums():
    return [F.sum("n").alias("items"), F.sum("r_sum").alias("r_sum"),
            F.sum("r_n").alias("r_n"), F.sum("r_ones").alias("r_ones")]


def flag_first_lines(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_line``: 1 on one line of each (order, keys), else 0. Its sum over a group is the
    group's number of distinct orders. Runs where the order-partitioned fact sits."""
    lines = Window.partitionBy("order_id", *keys).orderBy("order_id")
    return fact.withColumn("first_line", (F.row_number().over(lines) == 1).cast("long"))


def value_sums(fact: DataFrame, keys: Sequence[str], per: str) -> DataFrame:
    """Line sums per (keys, value of ``per``); ``orders`` adds up to the keys' distinct orders."""
    return flag_first_lines(fact, keys).groupBy(*keys, per).agg(F.sum("first_line").alias("orders"), *_line_sums())


def _rollup(fact: DataFrame, keys: Sequence[str], per: str | None, per_name: str) -> DataFrame:
    if per is None:
        return order_rollup(fact, keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"), *_merged_sums())
    return value_sums(fact, keys, per).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), *_merged_sums(), F.count(per).alias(per_name))


def group_rollup(fact: DataFrame, keys: Sequence[str], per: str | None = None,
                 per_name: str = "distinct", names: DataFrame | None = None) -> DataFrame:
    """Per group: ``orders`` (distinct order ids), ``items`` (rows), the flag sums and, with
    ``per``, ``per_name``: the number of distinct non-NULL values of that column.

    One pass over the fact. Without ``per`` lines are rolled up per (keys, order_id) where the
    order-partitioned fact sits, with no shuffle, and orders are then plain row counts. With
    ``per`` one line of each order is flagged there, and lines are then combined per (keys, value),
    so that a hot group is shared by many tasks, before the values are counted.

    With ``names`` (keys of each ``name_group``) the fact's name groups stand for the keys: the heavy
    steps hash a number in place of long names, which are joined to the small result.
    """
    if names is None:
        return _rollup(fact, keys, per, per_name)
    return _rollup(fact, ["name_group"], per, per_name).join(names, "name_group").drop("name_group")


def kpi_global(fact: DataFrame) -> DataFrame:
    """Headline KPIs: customers, orders, lines, mean basket, reorder rate and mean gap."""
    per_order = fact.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("r_sum"),
        F.count("reordered").alias("r_n"),
        exact_sum("days_since_prior_order").alias("gap_sum"),
        F.count("days_since_prior_order").alias("gap_n"),
    )
    totals = per_order.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_lines"),
        F.sum("r_sum").alias("r_sum"),
        F.sum("r_n").alias("r_n"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_n").alias("gap_n"),
    )
    return totals.select(
        "total_users",
        "total_orders",
        "total_lines",
        rounded_ratio("total_lines", "total_orders", 1).alias("avg_basket_size"),
        percent("r_sum", "r_n", 1).alias("global_reorder_rate_pct"),
        rounded_ratio("gap_sum", "gap_n", 1).alias("avg_days_between_orders"),
    )


def kpi_by_department(fact: DataFrame) -> DataFrame:
    """Per department: orders, items, share of items, reorder rate, products, items per product."""
    out = group_rollup(fact, ["department"], "product_id", "distinct_products")
    total = F.sum("items").over(Window.partitionBy())
    return out.select(
        "department",
        F.col("orders"),
        F.col("items").alias("items_sold"),
        percent("items", total, 2).alias("share_of_items_pct"),
        percent("r_sum", "r_n", 1).alias("reorder_rate_pct"),
        "distinct_products",
        rounded_ratio("items", "distinct_products", 1).alias("items_per_product"),
    ).orderBy(F.col("items_sold").desc(), F.col("department").asc_nulls_first())


def kpi_by_aisle(fact: DataFrame) -> DataFrame:
    """Per (department, aisle): orders, items, reorder rate and distinct products."""
    keys = ["department", "aisle"]
    return group_rollup(fact, keys, "product_id", "distinct_products").select(
        "department", "aisle", "orders",
        F.col("items").alias("items_sold"),
        percent("r_sum", "r_n", 1).alias("reorder_rate_pct"),
        "distinct_products",
    ).orderBy(F.col("items_sold").desc(), F.col("department").asc_nulls_first(),
              F.col("aisle").asc_nulls_first())


def product_name_sums(fact: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Orders, items, flag sums and ``unique_buyers`` per product name within department and aisle."""
    return group_rollup(fact, PRODUCT_KEYS, "user_id", "unique_buyers", names)


def kpi_top_products(fact: DataFrame, n: int = 30, names: DataFrame | None = None,
                     sums: DataFrame | None = None) -> DataFrame:
    """The ``n`` product names (within department and aisle) with the most lines, from their
    :func:`product_name_sums` where those are at hand."""
    out = (product_name_sums(fact, names) if sums is None else sums).select(
        *PRODUCT_KEYS, "orders",
        F.col("items").alias("items_sold"),
        percent("r_sum", "r_n", 1).alias("reorder_rate_pct"),
        "unique_buyers",
    )
    return out.orderBy(F.col("items_sold").desc(), *[F.col(k).asc_nulls_first() for k in PRODUCT_KEYS]).limit(n)


def _timed_fact(fact: DataFrame) -> DataFrame:
    """Fact rows that have both a weekday and an hour, as the time dimension links them."""
    return fact.where(F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull())


def kpi_by_dow(fact: DataFrame, week_start: int = 0) -> DataFrame:
    """Per weekday: orders, items and mean basket size, week starting on ``week_start``.

    The day name is the time dimension's attribute, computed from the weekday itself; every
    fact (weekday, hour) pair is present in the time dimension by construction, so joining it
    would only add a shuffle.
    """
    groups = group_rollup(_timed_fact(fact), ["order_dow"])
    out = groups.select(
        "order_dow",
        day_name("order_dow").alias("day_name"),
        "orders",
        F.col("items"),
        rounded_ratio("items", "orders", 1).alias("avg_basket_size"),
    )
    shifted = F.pmod(F.col("order_dow") - F.lit(week_start), F.lit(7))
    in_week = F.col("order_dow").between(0, 6)
    return out.orderBy(F.when(in_week, shifted).otherwise(F.col("order_dow")), "order_dow")


def kpi_by_hour(fact: DataFrame) -> DataFrame:
    """Per hour of day: orders, items and mean basket size with the time-of-day slot."""
    groups = group_rollup(_timed_fact(fact), ["order_hour_of_day"])
    return groups.select(
        "order_hour_of_day",
        time_slot("order_hour_of_day").alias("time_slot"),
        "orders",
        F.col("items"),
        rounded_ratio("items", "orders", 1).alias("avg_basket_size"),
    ).orderBy("order_hour_of_day")


def order_time_profile(fact: DataFrame) -> DataFrame:
    """Distinct orders per hour, per weekday and per both, as ``level`` hour, weekday and
    weekday_hour. Missing and out-of-range values are groups of their own."""
    day, hour, none = F.col("order_dow"), F.col("order_hour_of_day"), F.lit(None).cast("int")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), d.alias("order_dow"), h.alias("order_hour_of_day"))
                       for name, d, h in (("hour", none, hour), ("weekday", day, none), ("weekday_hour", day, hour))])
    # Both distinct steps run where the order-partitioned fact sits.
    times = fact.select("order_id", "order_dow", "order_hour_of_day").distinct().select("order_id", F.explode(levels).alias("t"))
    groups = times.select("order_id", "t.*").distinct().groupBy("level", "order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"))
    short = F.when(F.col("level") != "hour", F.substring(day_name("order_dow"), 1, 3))
    return groups.select("level", "order_dow", "order_hour_of_day", short.alias("day_name"), "orders")


def kpi_basket_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of basket sizes (lines per order) with each size's share of orders."""
    sizes = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))
    hist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("nb_orders"))
    total = F.sum("nb_orders").over(Window.partitionBy())
    return hist.select(
        "basket_size", "nb_orders", percent("nb_orders", total, 2).alias("pct_orders"),
    ).orderBy("basket_size")


def customer_base_summary(customers: DataFrame) -> DataFrame:
    """Number of customers and the plain mean of their reorder rates."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("reorder_rate").alias("avg_reorder_rate"),
    )
