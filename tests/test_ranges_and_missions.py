"""Core range, missions, product history, quarantine and one-pass measures against plain Python. All rows
are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cartlens.operators import model as M
from cartlens.operators.core_range import core_range_selection
from cartlens.operators.missions import mission_profiles, shopping_missions
from cartlens.operators.quality import quality_checks
from cartlens.plans import product_history
from test_refresh import DROPS, deliver
from worked_example import write


@pytest.mark.parametrize("seed, n", [(1, 30), (2, 5), (3, 60)])
def test_core_range_equals_plain_choices(spark, seed, n):
    rng = random.Random(seed)
    baskets = [{min(int(rng.expovariate(0.08)), 50) for _ in range(rng.randint(1, 4))} for _ in range(400)]
    fact = spark.createDataFrame([(k, p) for k, items in enumerate(baskets) for p in items for _ in range(1 + k % 2)],
                                 "order_id long, product_id long")
    names = spark.createDataFrame([(p, None if p % 5 == 0 else f"p{p % 7}") for p in range(51)], "product_id long, product_name string")
    want, left = [], list(baskets)
    while left and len(want) < n:
        new, product = min((-c, p) for p, c in Counter(p for b in left for p in b).items())
        left = [b for b in left if product not in b]
        want.append((len(want) + 1, product, None if product % 5 == 0 else f"p{product % 7}", -new, 1 - len(left) / 400))
    got = [tuple(r) for r in core_range_selection(fact, names, n).collect()]
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])


def test_core_range_without_lines(spark):
    fact = spark.createDataFrame([], "order_id long, product_id long")
    assert core_range_selection(fact, spark.createDataFrame([], "product_id long, product_name string")).count() == 0


def mission_rows(spark, baskets, scratch, k):
    fact = spark.createDataFrame([(o, p, d) for o, items in baskets.items() for p, d in items],
                                 "order_id long, product_id long, department_id long")
    departments = spark.createDataFrame([(d,) for d in range(6)], "department_id long")
    return {r["order_id"]: r["mission"] for r in shopping_missions(fact, departments, f"{scratch}/profiles", k).collect()}


def test_missions_hold_their_nearest_baskets(spark, scratch):
    rng = random.Random(4)
    baskets = {o: [(100 * d + rng.randint(0, 9), d) for d in (rng.choice([o % 4, o % 4, rng.randint(0, 4)]) for _ in range(rng.randint(1, 8)))]
               for o in range(1500)}
    baskets[7] = baskets[7] * 3
    got = mission_rows(spark, baskets, scratch, 4)
    mixes = {}
    for order, items in baskets.items():
        held = Counter(d for _, d in set(items))
        mixes[order] = tuple(held[d] / len(set(items)) for d in range(6))
    assert got.keys() == baskets.keys() and set(got.values()) == {1, 2, 3, 4}
    assert len({(mixes[o], m) for o, m in got.items()}) == len(set(mixes.values()))
    members = defaultdict(list)
    for order, mission in got.items():
        members[mission].append(mixes[order])
    centres = {m: [sum(x) / len(rows) for x in zip(*rows)] for m, rows in members.items()}

    def distance(order, mission):
        return sum((a - b) ** 2 for a, b in zip(mixes[order], centres[mission]))

    misplaced = sum(min(distance(o, c) for c in centres) < distance(o, m) - 1e-12 for o, m in got.items())
    assert misplaced <= 15
    stored = spark.read.parquet(f"{scratch}/profiles").collect()
    assert {r["mission"]: r["baskets"] for r in stored} == {m: len(rows) for m, rows in members.items()}
    assert all(r["share"] == pytest.approx(centres[r["mission"]][r["department_id"]]) for r in stored)


def test_few_mixes_are_missions_of_their_own(spark, scratch):
    got = mission_rows(spark, {1: [(1, 0)], 2: [(2, 0), (3, 0)], 3: [(1, 0), (9, 5)]}, scratch, 6)
    assert got[1] == got[2] != got[3]
    assert mission_rows(spark, {}, f"{scratch}/none", 6) == {}


def test_mixes_are_added_up_before_they_are_spread_over_departments(spark):
    mixes = spark.createDataFrame([([0.5, 0.5], 3), ([1.0, 0.0], 1), ([0.0, 1.0], 2)], "mix array<double>, baskets long")
    profiles = mission_profiles(mixes, F.when(F.col("mix")[0] > 0, 1).otherwise(2), [4, 7])
    assert sorted(map(tuple, profiles.collect())) == [(1, 4, 4, 0.625), (1, 7, 4, 0.375), (2, 4, 2, 0.0), (2, 7, 2, 1.0)]
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_product_versions_and_their_orders(spark, scratch):
    for drop in DROPS:
        deliver(f"{scratch}/drops", drop)
    for _ in range(2):  # a second run merges nothing again
        out = product_history.catalogue_change_impact(spark, f"{scratch}/drops", f"{scratch}/out")
        got = {(r["product_id"], r["version"]): tuple(r)[2:] for r in out.collect()}
        # Orders 10, 11 and 12 first came in d1 and order 13 in d2; order 12 is empty since d4.
        assert got == {
            (1, 1): ("Loaf", 1, 1, "d1", "d2", 2, 0.5), (1, 2): ("Rye loaf", 2, 2, "d3", None, 0, None),
            (2, 1): ('Milk, "fresh"', 2, 2, "d1", None, 1, 0.25), (3, 1): ("Pear", 3, 1, "d1", None, 1, 0.25),
            (4, 1): (None, 3, 1, "d3", None, 0, None)}


def test_the_last_line_of_a_repeated_product_counts(spark, scratch):
    deliver(f"{scratch}/drops", "d1")
    with open(f"{scratch}/drops/d1/products.csv", "a") as f:
        f.write("1,Old loaf,1,1\n1,New loaf,1,1\n")
    rows = product_history.delivered_products(spark, f"{scratch}/drops").where("product_id = 1").collect()
    assert [r["product_name"] for r in rows] == ["New loaf"]


def dirty_tables():
    orders = [(1, 1, "prior", 1, 0, 6, None), (1, 1, "prior", 1, 0, 6, None), (1, 1, "prior", 1, 7, 24, None),
              (2, None, "prior", 1, 7, 5, None), (3, 2, "train", 1, 6, 23, 3.0), (4, 3, "prior", 1, 2, 24, None)]
    return {"departments": [(1, "food")], "aisles": [(1, "bread"), (2, None)],
            "products": [(1, "Loaf", 1, 1), (2, None, 9, 1), (3, "Pie", 2, 8), (4, "Bun", 2, 1)],
            "basket_orders": orders,
            "order_lines_prior": [(1, 1, 1, 0), (1, 1, 1, 0), (1, 4, 0, 2), (1, 4, None, None), (2, 1, 1, 0)],
            "order_lines_train": [(3, 1, -1, 0), (3, 4, 1, 1)]}


def test_hot_products_of_a_large_catalogue_are_spread(spark):
    lines = spark.range(4000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 2 == 0, 113).otherwise(F.col("id")).alias("product_id"))
    dim = spark.range(3000).select(F.col("id").alias("product_id"), F.lit("n").alias("product_name"))
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = M.join_large_catalogue(lines, dim)
        tasks = joined.where("product_id = 113").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and sum(r["count"] for r in tasks) == 2001
        assert joined.count() == lines.join(dim, "product_id").count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
