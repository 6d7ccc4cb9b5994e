"""Which products of a customer's history will be in the latest basket.

Each product that a customer has bought before becomes one row of features: how often and how lately
the customer bought it, and how readily customers in general buy it again. All of them come from prior
orders alone. A logistic regression, fitted by Spark on the customers whose latest basket may be learnt
from, turns them into probabilities. Baskets held out for the test are never among the lessons, so they
can't influence it.

Lines are put together per order first, and whole orders then move to their customer. There everything
about a customer is worked out in place, and stored once as small numbers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import stored

FEATURES = ("share", "recent_share", "skipped", "times", "first_ago", "product_share", "product_again", "basket", "history")

#: Up to so many products, their figures are sent to every task instead of moving the candidates.
MAX_BROADCAST_PRODUCTS = 4_000_000


def latest_orders(orders: DataFrame) -> DataFrame:
    """``order_id``, ``user_id`` and ``known`` (whether its basket is delivered) of every latest order of
    a known customer. An order delivered both as train and as test counts as train."""
    return (orders.where(F.col("eval_set").isin("train", "test")).groupBy("order_id")
            .agg(F.min("user_id").alias("user_id"), F.bool_or(F.col("eval_set") == "train").alias("known"))
            .where(F.col("user_id").isNotNull()))


def baskets_of(lines: DataFrame) -> DataFrame:
    """Per order its distinct ``products``, and how ``many`` they are, a missing id being one more."""
    return (lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products"),
                                          F.bool_or(F.col("product_id").isNull()).cast("int").alias("missing"))
            .select("order_id", "products", (F.size("products") + F.col("missing")).alias("many")))


def candidates(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """One row per customer, product of its prior orders and latest order, with the counts that the
    features are made of and whether the latest basket holds the product (``found``).

    ``nth`` numbers a customer's latest orders; customers without one have a single row per product."""
    visits = (orders.where((F.col("eval_set") == "prior") & F.col("user_id").isNotNull())
              .groupBy("order_id", "user_id").agg(F.max("order_number").alias("at")))
    customer = Window.partitionBy("user_id")
    history = (visits.join(baskets_of(prior).hint("merge"), "order_id", "left")
               .withColumn("back", F.row_number().over(customer.orderBy(F.desc("at"), "order_id")))
               .select("user_id", "at", "products", F.count("*").over(customer).alias("orders"),
                       F.max("at").over(customer).alias("last"), F.sum("many").over(customer).alias("lines"),
                       F.max(F.when(F.col("back") == 5, F.col("at"))).over(customer).alias("fifth")))
    pairs = (history.withColumn("product_id", F.explode("products"))
             .groupBy("user_id", "product_id", "orders", "last", "lines")
             .agg(F.count("*").alias("n"), F.max("at").alias("newest"), F.min("at").alias("oldest"),
                  F.count_if(F.col("at") >= F.coalesce("fifth", F.lit(0))).alias("recent")))
    latest = (latest_orders(orders).join(baskets_of(train).select("order_id", "products"), "order_id", "left")
              .withColumn("nth", F.row_number().over(customer.orderBy("order_id"))))
    return (pairs.join(latest.hint("shuffle_hash"), "user_id", "left")
            .withColumn("found", F.coalesce(F.array_contains("products", F.col("product_id")), F.lit(False)).cast("int"))
            .drop("products"))


def with_features(rows: DataFrame) -> DataFrame:
    """The :func:`candidates` of latest orders with ``FEATURES``."""
    products = rows.where("nth is null or nth = 1").groupBy("product_id").agg(
        F.log1p(F.count("*")).alias("product_share"),
        F.avg(F.col("n") / F.col("orders")).alias("product_again"))
    products = stored(products, "product-figures")
    if products.count() <= MAX_BROADCAST_PRODUCTS:
        products = F.broadcast(products)
    return rows.where("nth is not null").join(products, "product_id").select(
        "order_id", "user_id", "product_id", "known", "found",
        (F.col("n") / F.col("orders")).alias("share"),
        (F.col("recent") / F.least("orders", F.lit(5))).alias("recent_share"),
        F.log1p(F.greatest(F.col("last") - F.col("newest"), F.lit(0))).alias("skipped"),
        F.log1p("n").alias("times"),
        F.log1p(F.greatest(F.col("last") - F.col("oldest"), F.lit(0))).alias("first_ago"),
        "product_share", "product_again", F.log1p(F.col("lines") / F.col("orders")).alias("basket"),
        F.log1p("orders").alias("history"))


def next_basket_prediction(orders: DataFrame, prior: DataFrame, train: DataFrame, folds: int = 5) -> DataFrame:
    """For every test order, and every train order of the customers held out (ids divisible by
    ``folds``), each product of the customer's prior orders with the ``probability`` that the basket
    holds it. ``bought`` says whether it did; NULL for test orders.

    Repeated rows add nothing. Without baskets to learn from, a product's share of the customer's
    orders stands for the probability."""
    rows = stored(candidates(orders, prior, train), "basket-candidates")
    held_out = F.col("known") & (F.col("user_id") % folds == 0)
    rated = with_features(rows)
    lesson, asked = F.col("known") & ~held_out, held_out | ~F.col("known")
    if rows.where(lesson).select("found").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(labelCol="found", regParam=1e-4, maxIter=50).fit(
            vectors.transform(rated.where(lesson)).select("features", "found"))
        scored = (model.transform(vectors.transform(rated.where(asked)))
                  .withColumn("probability", vector_to_array("probability")[1]))
    else:
        scored = rated.where(asked).withColumn("probability", F.col("share"))
    return scored.select("order_id", "product_id", F.when(held_out, F.col("found")).alias("bought"), "probability")
