"""Shopping missions: groups of baskets with a similar mix of departments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root

#: Largest share of baskets that may lie nearer to another mission's centre than to their own.
MAX_MISPLACED = 0.002


def basket_mixes(fact: DataFrame, departments: list[int]) -> DataFrame:
    """Per order its ``mix``: which share of its distinct products lies in each of ``departments``."""
    held = fact.groupBy("order_id").agg(F.collect_set(F.struct("product_id", "department_id")).alias("held"))
    shares = F.transform(F.lit(departments).cast("array<long>"), lambda d: F.size(
        F.filter("held", lambda line: line["department_id"] == d)) / F.size("held"))
    return held.select("order_id", shares.alias("mix"))


def _nearest(mix: Column, centres: list[list[float]]) -> Column:
    """Squared ``distance`` to the nearest centre and its number from 1 (``mission``), the first of equally
    near ones."""
    points = np.array(centres, dtype=float)

    @F.arrow_udf("distance double, mission int")
    def nearest(mixes: pa.Array) -> pa.Array:
        shares = mixes.flatten().to_numpy(zero_copy_only=False).reshape(len(mixes), points.shape[1])
        distances = np.zeros((len(mixes), len(points)))
        for i in range(points.shape[1]):  # added up in one order, so equal mixes have equal distances
            distances += (shares[:, i, None] - points[:, i]) ** 2
        return pa.StructArray.from_arrays(
            [pa.array(distances.min(axis=1)), pa.array(distances.argmin(axis=1) + 1, pa.int32())], ["distance", "mission"])

    return nearest(mix)


def _share_sums(width: int) -> list[Column]:
    return [F.sum(F.col("mix")[i] * F.col("baskets")).alias(f"share_{i}") for i in range(width)]


def mission_centres(mixes: DataFrame, k: int) -> list[list[float]]:
    """Centres whose nearest mixes form ``k`` missions, none of them empty, each with its mean mix so
    close to its centre that at most :data:`MAX_MISPLACED` of the baskets would change missions.

    ``mixes`` holds distinct mixes with their number of ``baskets``. With ``k`` of them or fewer, each is
    a centre. Only sums per mission reach the driver.
    """
    few = mixes.select("mix").orderBy("mix").limit(k + 1).collect()
    if len(few) <= k:
        return [list(r["mix"]) for r in few]
    width = len(few[0]["mix"])
    start = KMeans(k=k, seed=7, maxIter=200, tol=1e-3, weightCol="baskets").fit(
        mixes.select(array_to_vector("mix").alias("features"), F.col("baskets").cast("double").alias("baskets")))
    centres = [[float(x) for x in c] for c in start.clusterCenters()]
    total = mixes.agg(F.sum("baskets")).first()[0]
    before = None
    while True:
        found = mixes.withColumn("now", _nearest(F.col("mix"), centres))
        found = found.withColumn("then", F.col("now") if before is None else _nearest(F.col("mix"), before))
        moved = F.when(F.col("then.mission") != F.col("now.mission"), F.col("baskets")).otherwise(0)
        sums = (found.select("now.mission", "now.distance", "mix", "baskets", moved.alias("moved"))
                .groupBy("mission").agg(
                    F.sum("baskets").alias("baskets"), F.sum("moved").alias("moved"),
                    F.max(F.struct("distance", "mix")).alias("farthest"),
                    *_share_sums(width)).collect())
        if before is not None and sum(r["moved"] for r in sums) <= MAX_MISPLACED * total:
            return before
        means = [[r[f"share_{i}"] / r["baskets"] for i in range(width)] for r in sums]
        if len(sums) == k:
            before = centres
        else:
            # A mix far from its own centre starts each missing mission.
            before = None
            far = sorted((r["farthest"] for r in sums), key=lambda f: (-f["distance"], f["mix"]))
            means += [list(f["mix"]) for f in far[:k - len(sums)] if f["distance"] > 0]
        centres = means


def mission_profiles(mixes: DataFrame, mission: Column, departments: list[int]) -> DataFrame:
    """Per mission and department the mission's ``baskets`` and the department's mean ``share``. Mixes are added
    up per mission first, so only as many rows as there are missions are spread over departments."""
    sums = mixes.select(mission.alias("mission"), "mix", "baskets").groupBy("mission").agg(
        F.sum("baskets").alias("baskets"), *_share_sums(len(departments)))
    means = F.array(*[F.struct(F.lit(d).cast("long").alias("department_id"), (F.col(f"share_{i}") / F.col("baskets")).alias("share"))
                      for i, d in enumerate(departments)]).cast("array<struct<department_id:long,share:double>>")
    return sums.select("mission", "baskets", F.inline(means)).select("mission", "department_id", "baskets", "share")


def shopping_missions(fact: DataFrame, departments: DataFrame, profile_path: str, k: int = 6) -> DataFrame:
    """Put every basket into one of ``k`` missions by its mix of departments: ``order_id, mission``.

    Repeated lines count once, and baskets with equal mixes share a mission. Writes one row per mission
    and department to ``profile_path``: the mission's ``baskets`` and the mean ``share`` of the department.

    Centres are fitted on the distinct mixes, weighted by their baskets; every basket then finds its
    mission by itself, so no basket is joined or moved for it.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    ids = sorted(r[0] for r in departments.select("department_id").distinct().collect() if r[0] is not None)
    baskets = basket_mixes(fact, ids).checkpoint()
    mixes = baskets.groupBy("mix").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    centres = mission_centres(mixes, k)
    mission = _nearest(F.col("mix"), centres)["mission"] if centres else F.lit(None).cast("int")
    mission_profiles(mixes, mission, ids).write.mode("overwrite").parquet(profile_path)
    return baskets.select("order_id", mission.alias("mission"))
