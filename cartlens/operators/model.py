"""Star schema: product, time and customer dimensions around a wide basket-line fact.

The fact is built with one shuffle join on ``order_id``. The product dimension grows with the
catalogue, not with sales: it is joined after the orders, so that no names travel through that
shuffle, and broadcast when the product table is under a size bound (:func:`catalogue_is_small`).
Beyond the bound it is shuffle-joined before the orders, with the lines of hot products dealt to many tasks. (Without statistics
Spark's estimate of a three-way dimension join is far too large, so left alone it would rather
broadcast the line table.) The fact comes out hash-partitioned by ``order_id``, and every later
aggregation keyed by order (basket sizes, per-order department sets, customer rollups) runs on
it without another shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.bands import day_name, time_slot
from cartlens.sources.tables import Staging

FACT_COLUMNS = (
    "order_id", "product_id", "add_to_cart_order", "reordered", "eval_set", "user_id",
    "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order", "product_name",
    "aisle", "department", "aisle_id", "department_id",
)

LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")


def dim_product(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with their aisle and department names; unknown parents drop the product."""
    return (
        products.join(aisles.select("aisle_id", "aisle"), "aisle_id")
        .join(departments.select("department_id", "department"), "department_id")
        .select("product_id", "product_name", "aisle", "department", "aisle_id", "department_id")
    )


PRODUCT_KEYS = ("product_name", "department", "aisle")


def with_name_groups(products_dim: DataFrame) -> DataFrame:
    """Add ``name_group``, one number for all products that share name, department and aisle (NULL
    equal to NULL): the smallest of their ids. Reports by name then group by a number, which comes
    with the fact's own product join."""
    return products_dim.withColumn("name_group", F.min("product_id").over(Window.partitionBy(*PRODUCT_KEYS)))


def dim_time(orders: DataFrame) -> DataFrame:
    """Every observed (weekday, hour) pair with its day name and time-of-day slot."""
    return (
        orders.select("order_dow", "order_hour_of_day").distinct()
        .select("order_dow", "order_hour_of_day",
                day_name().alias("day_name"), time_slot().alias("time_slot"))
    )


def order_lines_union(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both line files stacked, repeats kept, tagged with the file each line came from."""
    return (
        prior.select(*LINE_COLUMNS).withColumn("eval_set", F.lit("prior"))
        .unionByName(train.select(*LINE_COLUMNS).withColumn("eval_set", F.lit("train")))
    )


# Largest product catalogue broadcast to every task when building the fact, as stored bytes of
# the product table (or rows, for a table that is not read from files); beyond it the product
# join falls back to a shuffle join.
MAX_BROADCAST_PRODUCT_BYTES = 128 << 20
MAX_BROADCAST_PRODUCTS = 2_000_000


def stored_bytes(df: DataFrame) -> int | None:
    """Total size of the files that ``df`` is read from (a listing, no Spark job), or None without files."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    size = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        size += path.getFileSystem(conf).getFileStatus(path).getLen()
    return size


def catalogue_is_small(products: DataFrame) -> bool:
    """Whether the product table is small enough to broadcast to every task: by its stored size, else by
    its row count."""
    size = stored_bytes(products)
    return products.count() <= MAX_BROADCAST_PRODUCTS if size is None else size <= MAX_BROADCAST_PRODUCT_BYTES


# Stored bytes of lines that one task joins to their orders. Sorting and grouping takes a hundred times
# that in memory, since stored lines are packed tightly.
LINE_BYTES_PER_TASK = 4 << 20


def order_parts(lines: DataFrame) -> int:
    """Into how many parts stored lines are dealt by order: one for every core at least."""
    return max((stored_bytes(lines) or 0) // LINE_BYTES_PER_TASK, lines.sparkSession.sparkContext.defaultParallelism)


def dealt_by_order(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt by ``order_id`` into as many parts as the stored lines need, so that a task's memory
    does not grow with them. Tables with less than a part for every core are left to Spark."""
    parts = order_parts(lines)
    if parts <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines, orders
    return lines.repartition(parts, "order_id"), orders.repartition(parts, "order_id")


# A product with at least this share of all lines is spread over tasks when a large catalogue is joined;
# there can be no more than 1 / HOT_SHARE such products.
HOT_SHARE = 0.001


def join_large_catalogue(lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Lines joined to their known product by a shuffle on ``product_id`` that splits hot products.

    The lines of a hot product are dealt to as many parts as there are shuffle partitions, by their order,
    and its catalogue row is repeated for each part. All other products have one part."""
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    bound = lines.select(F.count(F.lit(1)) * F.lit(HOT_SHARE)).scalar()
    hot = [r["product_id"] for r in counts.where((F.col("n") >= bound) & F.col("product_id").isNotNull()).collect()]
    if not hot:
        return lines.join(products_dim.hint("merge"), "product_id")
    is_hot = F.col("product_id").isin(hot)
    dealt = lines.withColumn("part", F.when(is_hot, F.pmod(F.xxhash64("order_id"), F.lit(parts))).otherwise(0).cast("int"))
    repeated = products_dim.withColumn("part", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(repeated.hint("merge"), ["product_id", "part"]).drop("part")


def fact_order_lines(lines: DataFrame, orders: DataFrame, products_dim: DataFrame,
                     broadcast_products: bool = True) -> DataFrame:
    """Each line joined to every order row with its id and to its known product.

    Lines without a matching order or product drop out; a line whose order id is delivered k
    times yields k rows. The product dimension is broadcast (when ``broadcast_products``, which
    callers decide with :func:`catalogue_is_small`) and joined last, so only narrow lines are
    shuffled. The order join is a shuffle (sort-merge) join on ``order_id``: both sides grow with
    the data, and the fact comes out hash-partitioned by order, which every per-order rollup
    downstream reuses without another shuffle. A ``name_group`` of the dimension is kept.
    """
    order_cols = orders.select("order_id", "user_id", "order_number", "order_dow",
                               "order_hour_of_day", "days_since_prior_order")
    if not broadcast_products:
        lines = join_large_catalogue(lines, products_dim)
    lines, order_cols = dealt_by_order(lines, order_cols)
    fact = lines.join(order_cols.hint("merge"), "order_id")
    if broadcast_products:
        fact = fact.join(F.broadcast(products_dim), "product_id")
    return fact.select(*[c for c in (*FACT_COLUMNS, "name_group") if c in fact.columns])


def dim_customer(fact: DataFrame) -> DataFrame:
    """Per customer (NULL is one customer): orders, lines, line-weighted basket size and gap,
    last order number, reorder rate and number of departments bought from. Unrounded.

    One pass over the fact. Lines are rolled up per (order, customer, department) where the
    order-partitioned fact sits; windows over each order (no shuffle) then put the order's sums and its
    basket size on one row per (order, customer), so that the other rows carry little but their
    department. The rows are then combined per (customer, department), a shuffle spread over departments
    as well, and finally per customer, where a customer's departments are counted and only map-side
    partial sums move.
    """
    per_order = fact.groupBy("order_id", "user_id", "department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("days_since_prior_order").alias("gap_sum"),
        F.count("days_since_prior_order").alias("gap_n"),
        F.sum("reordered").alias("r_sum"),
        F.count("reordered").alias("r_n"),
        F.max("order_number").alias("max_on"),
    )
    whole = Window.partitionBy("order_id", "user_id")
    first = F.row_number().over(whole.orderBy("department_id")) == 1
    per_order = per_order.select(
        "user_id", "department_id",
        first.alias("first"),
        F.sum("n").over(Window.partitionBy("order_id")).alias("s"),
        F.max("max_on").over(whole).alias("max_on"),
        *[F.sum(c).over(whole).alias(c) for c in ("n", "gap_sum", "gap_n", "r_sum", "r_n")],
    ).select(
        "user_id", "department_id", F.col("first").cast("long").alias("first"),
        *[F.when(F.col("first"), F.col(c)).alias(c) for c in ("s", "n", "gap_sum", "gap_n", "r_sum", "r_n", "max_on")],
    )
    per_department = per_order.groupBy("user_id", "department_id").agg(
        F.sum("first").alias("orders"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("s")).alias("weighted"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_n").alias("gap_n"),
        F.sum("r_sum").alias("r_sum"),
        F.sum("r_n").alias("r_n"),
        F.max("max_on").alias("max_on"),
    )
    customers = per_department.groupBy("user_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("n").alias("total_items"),
        F.sum("weighted").alias("weighted"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_n").alias("gap_n"),
        F.sum("r_sum").alias("r_sum"),
        F.sum("r_n").alias("r_n"),
        F.max("max_on").alias("max_order_number"),
        F.count("department_id").alias("distinct_departments"),
    )
    return customers.select(
        "user_id",
        "total_orders",
        "total_items",
        (F.col("weighted") / F.col("total_items")).alias("avg_basket_size"),
        "max_order_number",
        F.try_divide(F.col("gap_sum"), F.col("gap_n").cast("double")).alias("avg_days_between_orders"),
        F.try_divide(F.col("r_sum").cast("double"), F.col("r_n").cast("double")).alias("reorder_rate"),
        "distinct_departments",
    )


def cap_prior_lines(prior: DataFrame, n: int = 300_000) -> DataFrame:
    """At most ``n`` prior lines, unchanged, as the packaged build loads them.

    The packaged build applies no order, so any ``n`` rows will do; ``limit`` lets each task
    stop early and only ``n`` rows ever reach the final single-partition stage.
    """
    return prior.select(*LINE_COLUMNS).limit(n)


@dataclass
class Model:
    """The staging tables and the star schema built from them, lazily."""

    staging: Staging

    @cached_property
    def dim_product(self) -> DataFrame:
        s = self.staging
        return dim_product(s.products, s.aisles, s.departments)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.staging.orders)

    @cached_property
    def lines(self) -> DataFrame:
        return order_lines_union(self.staging.prior, self.staging.train)

    @cached_property
    def small_catalogue(self) -> bool:
        """Whether the product catalogue is small enough to broadcast to every task."""
        return catalogue_is_small(self.staging.products)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_order_lines(self.lines, self.staging.orders, self.dim_product, self.small_catalogue)

    @cached_property
    def named_fact(self) -> DataFrame:
        """The fact with each line's ``name_group``, for reports by product name."""
        return fact_order_lines(self.lines, self.staging.orders, with_name_groups(self.dim_product), self.small_catalogue)

    @cached_property
    def unnamed_fact(self) -> DataFrame:
        """The fact with no more of a product than its id and department, for steps that move whole lines."""
        keys = self.dim_product.select("product_id", "department_id").distinct()
        return fact_order_lines(self.lines, self.staging.orders, keys, self.small_catalogue)

    @cached_property
    def names(self) -> DataFrame:
        """Name, department and aisle of each ``name_group``."""
        return (with_name_groups(self.dim_product).where("product_id = name_group")
                .select("name_group", *PRODUCT_KEYS).dropDuplicates(["name_group"]))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.fact)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_product": self.dim_product,
            "dim_time": self.dim_time,
            "fact_order_lines": self.fact,
            "dim_customer": self.dim_customer,
        }
