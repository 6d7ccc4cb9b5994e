"""Data-quality checks. Each check returns one row with ``violations``; 0 means it passes.

The report evaluates all checks on one table in a single aggregation (one scan of the orders,
one of the fact) and the two catalogue checks as anti-joins, instead of one job per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.model import Model, dealt_by_order

CHECK_NAMES = (
    "chk_orders_grain_unique",
    "chk_fact_lines_no_orphan_orders",
    "chk_fact_lines_no_orphan_products",
    "chk_add_to_cart_order_positive",
    "chk_reordered_binary",
    "chk_order_hour_range",
    "chk_order_dow_range",
    "chk_products_no_orphan_aisle",
    "chk_products_no_orphan_dept",
)


def _one(df: DataFrame, expr: Column) -> DataFrame:
    return df.agg(expr.cast("long").alias("violations"))


# Per-table violation expressions; NULL passes the range and value checks.
def _orders_grain(orders_df: DataFrame) -> Column:
    return F.count(F.lit(1)) - F.count_distinct("order_id")


ORDER_RULES = {
    "chk_order_hour_range": lambda: F.count_if(~F.col("order_hour_of_day").between(0, 23)),
    "chk_order_dow_range": lambda: F.count_if(~F.col("order_dow").between(0, 6)),
}

FACT_RULES = {
    "chk_fact_lines_no_orphan_orders": lambda: F.count_if(F.col("user_id").isNull()),
    "chk_fact_lines_no_orphan_products": lambda: F.count_if(F.col("product_name").isNull()),
    "chk_add_to_cart_order_positive": lambda: F.count_if(F.col("add_to_cart_order") <= 0),
    "chk_reordered_binary": lambda: F.count_if(~F.col("reordered").isin(0, 1)),
}


def chk_orders_grain_unique(orders: DataFrame) -> DataFrame:
    """Order rows beyond one per order id; a NULL id is a violation."""
    return _one(orders, _orders_grain(orders))


def chk_order_hour_range(orders: DataFrame) -> DataFrame:
    return _one(orders, ORDER_RULES["chk_order_hour_range"]())


def chk_order_dow_range(orders: DataFrame) -> DataFrame:
    return _one(orders, ORDER_RULES["chk_order_dow_range"]())


def chk_fact_lines_no_orphan_orders(fact: DataFrame) -> DataFrame:
    """Fact lines with no customer. Lines without an order never reach the fact; see
    :func:`orphan_lines` for those."""
    return _one(fact, FACT_RULES["chk_fact_lines_no_orphan_orders"]())


def chk_fact_lines_no_orphan_products(fact: DataFrame) -> DataFrame:
    return _one(fact, FACT_RULES["chk_fact_lines_no_orphan_products"]())


def chk_add_to_cart_order_positive(fact: DataFrame) -> DataFrame:
    return _one(fact, FACT_RULES["chk_add_to_cart_order_positive"]())


def chk_reordered_binary(fact: DataFrame) -> DataFrame:
    return _one(fact, FACT_RULES["chk_reordered_binary"]())


def _orphans(products: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    return products.select(key).join(parent.select(key), key, "left_anti")


def chk_products_no_orphan_aisle(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Products whose aisle id has no aisle row; a NULL id never matches."""
    return _one(_orphans(products, aisles, "aisle_id"), F.count(F.lit(1)))


def chk_products_no_orphan_dept(products: DataFrame, departments: DataFrame) -> DataFrame:
    return _one(_orphans(products, departments, "department_id"), F.count(F.lit(1)))


def chk_fact_grain_unique(fact: DataFrame) -> DataFrame:
    """Fact rows beyond one per (order, product, source tag); a NULL in the triple is a violation."""
    keys = ["order_id", "product_id", "eval_set"]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    grains = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _one(grains, F.coalesce(F.sum(F.col("n") - complete.cast("long")), F.lit(0)))


def _unpivot(wide: DataFrame, names) -> DataFrame:
    return wide.unpivot([], list(names), "check", "violations")


def quality_checks(model: Model) -> DataFrame:
    """All nine checks as ``check, violations``, in their canonical order."""
    s = model.staging
    orders = s.orders.agg(
        _orders_grain(s.orders).cast("long").alias("chk_orders_grain_unique"),
        *[rule().cast("long").alias(name) for name, rule in ORDER_RULES.items()],
    )
    fact = model.fact.agg(*[rule().cast("long").alias(name) for name, rule in FACT_RULES.items()])
    aisle = chk_products_no_orphan_aisle(s.products, s.aisles).withColumnRenamed(
        "violations", "chk_products_no_orphan_aisle")
    dept = chk_products_no_orphan_dept(s.products, s.departments).withColumnRenamed(
        "violations", "chk_products_no_orphan_dept")
    parts = [
        _unpivot(orders, ["chk_orders_grain_unique", *ORDER_RULES]),
        _unpivot(fact, FACT_RULES),
        _unpivot(aisle, ["chk_products_no_orphan_aisle"]),
        _unpivot(dept, ["chk_products_no_orphan_dept"]),
    ]
    out = reduce(DataFrame.unionByName, parts)
    order = F.array_position(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("check"))
    return out.orderBy(order).select("check", "violations")


def quality_report(model: Model) -> DataFrame:
    """The nine checks with a status: ``OK`` at zero violations, else ``ECHEC``."""
    return quality_checks(model).withColumn(
        "status", F.when(F.col("violations") == 0, "OK").otherwise("ECHEC"))


# Cloud report: six checks, some under shorter names, sorted by name.
CLOUD_CHECKS = {
    "chk_orders_grain_unique": "chk_orders_grain_unique",
    "chk_no_orphan_products": "chk_fact_lines_no_orphan_products",
    "chk_reordered_binary": "chk_reordered_binary",
    "chk_hour_range": "chk_order_hour_range",
    "chk_dow_range": "chk_order_dow_range",
    "chk_products_no_orphan_aisle": "chk_products_no_orphan_aisle",
}


def cloud_quality_checks(model: Model) -> DataFrame:
    """The six-check report of the cloud warehouse, as ``controle, violations``."""
    checks = quality_checks(model)
    mapping = F.create_map(*[x for k, v in CLOUD_CHECKS.items() for x in (F.lit(v), F.lit(k))])
    return (
        checks.where(F.col("check").isin(list(CLOUD_CHECKS.values())))
        .select(mapping[F.col("check")].alias("controle"), "violations")
        .orderBy("controle")
    )


def orphan_lines(model: Model) -> DataFrame:
    """Lines the fact drops: those with an unknown order and those with an unknown product
    (no product row, or a product whose aisle or department is unknown)."""
    lines = model.lines.select("order_id", "product_id")
    dealt, orders = dealt_by_order(lines, model.staging.orders.select("order_id"))
    missing_order = dealt.join(orders, "order_id", "left_anti")
    # The catalogue side is broadcast when small, so lines are never shuffled by product (one
    # product can hold a tenth of all lines).
    known = model.dim_product.select("product_id")
    known = F.broadcast(known) if model.small_catalogue else known
    missing_product = lines.join(known, "product_id", "left_anti")
    return missing_order.agg(F.lit("missing_order").alias("reason"), F.count(F.lit(1)).alias("lines")) \
        .unionByName(missing_product.agg(F.lit("missing_product").alias("reason"),
                                         F.count(F.lit(1)).alias("lines")))


def info_dataset_summary(model: Model) -> DataFrame:
    """Entity counts: orders, customers, products, fact lines, departments and aisles."""
    s = model.staging
    parts = [
        s.orders.agg(F.lit("orders").alias("entity"), F.count(F.lit(1)).alias("n")),
        s.orders.agg(F.lit("users").alias("entity"), F.count_distinct("user_id").alias("n")),
        s.products.agg(F.lit("products").alias("entity"), F.count(F.lit(1)).alias("n")),
        model.fact.agg(F.lit("order_lines").alias("entity"), F.count(F.lit(1)).alias("n")),
        s.departments.agg(F.lit("departments").alias("entity"), F.count(F.lit(1)).alias("n")),
        s.aisles.agg(F.lit("aisles").alias("entity"), F.count(F.lit(1)).alias("n")),
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("entity")


def row_counts(tables: dict[str, DataFrame], label: str = "tbl") -> DataFrame:
    """One row per named table with its row count, sorted by name."""
    parts = [df.agg(F.lit(name).alias(label), F.count(F.lit(1)).alias("n")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy(label)


def table_row_counts(model: Model) -> DataFrame:
    """Row counts of the six staging tables and the four model tables."""
    s = model.staging
    return row_counts({
        "STG_ORDERS": s.orders,
        "STG_ORDER_PRODUCTS_PRIOR": s.prior,
        "STG_ORDER_PRODUCTS_TRAIN": s.train,
        "STG_PRODUCTS": s.products,
        "STG_AISLES": s.aisles,
        "STG_DEPARTMENTS": s.departments,
        "FACT_ORDER_LINES": model.fact,
        "DIM_PRODUCT": model.dim_product,
        "DIM_CUSTOMER": model.dim_customer,
        "DIM_TIME": model.dim_time,
    })
