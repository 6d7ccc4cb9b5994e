"""Association rules between products that are bought together.

Frequent product sets of any size come from Spark's own FP-growth, which deals the baskets out by
their rarer products and mines each share on its own. Rules then follow from joins between the
frequent sets, so neither pairs nor baskets are gathered anywhere. Thresholds are compared as whole
numbers: a set that lies exactly on one is kept.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root


def frequent_sets(baskets: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    """``items`` (ascending) and ``baskets`` of every set held by at least ``min_support`` of the
    ``n_baskets`` rows of ``baskets`` (items)."""
    share = Fraction(str(min_support))
    least = max(1, -(-share.numerator * n_baskets // share.denominator))
    # FP-growth rounds the share up to a number of baskets; half a basket less gives exactly ``least``.
    sets = FPGrowth(minSupport=(least - 0.5) / n_baskets, itemsCol="items").fit(baskets).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def product_association_rules(fact: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules from a set of products (``antecedent``, ascending ids) to one more (``consequent``), with
    the ``baskets`` that hold all of them, ``confidence`` and ``lift``.

    A basket is an order with its distinct products. Support is relative to all baskets; both
    thresholds include equality."""
    empty = "antecedent array<bigint>, consequent bigint, baskets bigint, confidence double, lift double"
    spark = fact.sparkSession
    checkpoint_root(spark)
    # Mining reads the baskets several times; the checkpoint keeps it from building the fact again.
    baskets = fact.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint()
    n_baskets = baskets.count()
    if not n_baskets:
        return spark.createDataFrame([], empty)
    sets = frequent_sets(baskets, n_baskets, min_support).checkpoint()
    supports = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("antecedent_baskets"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("baskets").alias("consequent_baskets"))
    share = Fraction(str(min_confidence))
    confidence = F.col("baskets") / F.col("antecedent_baskets")
    return (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
            .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
            .join(supports, "antecedent").join(singles, "consequent")
            .where(F.col("baskets") * share.denominator >= F.col("antecedent_baskets") * share.numerator)
            .select("antecedent", "consequent", "baskets", confidence.alias("confidence"),
                    (confidence / (F.col("consequent_baskets") / n_baskets)).alias("lift")))
