"""The few products that reach the most baskets, for a small store or a promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root

#: Products whose overlaps are counted in one pass. Baskets then fall into at most 2 ** SHORTLIST kinds.
SHORTLIST = 12


def core_range_selection(fact: DataFrame, products_dim: DataFrame, n: int = 30) -> DataFrame:
    """Choose up to ``n`` products one after another, each the one held by the most baskets that hold
    none of those before (the lowest ``product_id`` of tied ones), until every basket is reached.

    Returns ``rank, product_id, product_name, new_baskets, reached_share``. Repeated lines count once.
    A fact without lines gives no rows.

    Baskets are stored once. A pass then counts the products of all baskets not reached yet and lists the
    leading ones, and a second one counts the baskets by which of those they hold. That is enough to make
    several exact choices: further ones wait for the next pass as soon as a product outside the list
    could win.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    baskets = fact.groupBy("order_id").agg(F.collect_set("product_id").alias("products")).select("products").checkpoint()
    total = baskets.count()
    chosen: list[tuple[int, int]] = []
    while len(chosen) < n:
        left = baskets
        if chosen:
            left = baskets.where(~F.arrays_overlap("products", F.array(*[F.lit(p).cast("long") for p, _ in chosen])))
        leading = (left.select(F.explode("products").alias("product_id")).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("held")).orderBy(F.desc("held"), "product_id").limit(SHORTLIST + 1).collect())
        if not leading:
            break
        order = [(-r["held"], r["product_id"]) for r in leading]
        listed = [p for _, p in order[:SHORTLIST]]
        flags = F.array(*[F.array_contains("products", F.lit(p).cast("long")) for p in listed])
        kinds = left.groupBy(flags.alias("holds")).agg(F.count(F.lit(1)).alias("n")).collect()
        outside = order[SHORTLIST] if len(order) > SHORTLIST else None
        chosen += _certain_choices([(r["holds"], r["n"]) for r in kinds], listed, outside, n - len(chosen))
    rows, reached = [], 0
    for rank, (product, new) in enumerate(chosen, 1):
        reached += new
        rows.append((rank, product, new, reached / total))
    ranks = spark.createDataFrame(rows, "rank int, product_id long, new_baskets long, reached_share double")
    names = (products_dim.where(F.col("product_id").isin([p for p, _ in chosen]))
             .groupBy("product_id").agg(F.min("product_name").alias("product_name")))
    return (ranks.join(names, "product_id", "left").orderBy("rank")
            .select("rank", "product_id", "product_name", "new_baskets", "reached_share"))


def _certain_choices(kinds, listed, outside, wanted) -> list[tuple[int, int]]:
    """Choices among ``listed`` products that no other product can beat: ``outside`` is the best
    (-baskets, id) among the others, whose counts can only fall with every choice."""
    picks = []
    while len(picks) < wanted:
        held = [(-sum(n for holds, n in kinds if holds[i]), p, i) for i, p in enumerate(listed)]
        count, product, i = min(held)
        if count == 0 or (outside is not None and (count, product) > outside):
            break
        picks.append((product, -count))
        kinds = [(holds, n) for holds, n in kinds if not holds[i]]
    return picks
