"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id it can reach) for every id in ``links``
    (a, b: undirected links in any order, repeats allowed).

    Alternates two steps that keep the number of links in proportion: every id sends its larger
    neighbours to its smallest one, then its smaller ones. Smallest neighbours come from a
    pre-aggregated minimum, so an id with very many links never gathers them in one task. Each
    round is written to the shared folder. The number of rounds grows with the logarithm of the
    longest chain.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "links")
    while True:
        # Larger neighbours go to the smallest id around.
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        # Then all smaller neighbours go to the smallest of them.
        large = stored(large.where(a != b).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(b.alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        after = stored(small.where(a != b).distinct(), "links")
        # Done when every id has one link and no smallest id has one of its own.
        ends = after.select(b.alias("a")).distinct().join(after, "a", "left_semi").limit(1).count()
        links = after
        if not ends and not after.groupBy("a").count().where("count > 1").limit(1).count():
            break
    return links.select(a.alias("id"), b.alias("component_id")).union(
        links.select(b.alias("id"), b.alias("component_id")).distinct())
