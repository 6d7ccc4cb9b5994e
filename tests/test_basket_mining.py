"""Association rules, repurchase waits, next baskets and name groups against plain Python. The small
random deliveries are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from cartlens.operators import model as M
from cartlens.operators.associations import product_association_rules
from cartlens.operators.next_basket import next_basket_prediction
from cartlens.plans import jobs
from worked_example import write

ORDER = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double"
LINE = "order_id long, product_id long, add_to_cart_order int, reordered int"


def rules(baskets, support, confidence):
    held = Counter()
    for items in baskets:
        for n in range(1, len(items) + 1):
            held.update(combinations(sorted(items), n))
    out = {}
    for items, n in held.items():
        if len(items) > 1 and Fraction(n, len(baskets)) >= Fraction(support):
            for b in items:
                a = tuple(x for x in items if x != b)
                if Fraction(n, held[a]) >= Fraction(confidence):
                    out[a, b] = (n, n / held[a], n / held[a] / (held[(b,)] / len(baskets)))
    return out


@pytest.mark.parametrize("support, confidence", [("0.07", "0.5"), ("0.1", "0.2"), ("0.29", "0.75"), ("1", "1")])
def test_rules_equal_brute_force(spark, support, confidence):
    rng = random.Random(support)
    # 100 baskets put many sets exactly on a threshold.
    baskets = [{p for p in range(7) if rng.random() < (0.5, 0.3, 0.2, 0.1)[p % 4]} | {9} for _ in range(100)]
    fact = spark.createDataFrame([(k, p) for k, items in enumerate(baskets) for p in items for _ in range(1 + k % 2)],
                                 "order_id long, product_id long")
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["baskets"], r["confidence"], r["lift"])
           for r in product_association_rules(fact, float(support), float(confidence)).collect()}
    want = rules(baskets, support, confidence)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    if support == "0.07":
        assert max(len(a) for a, _ in want) >= 3


def test_rules_without_baskets(spark):
    assert product_association_rules(spark.createDataFrame([], "order_id long, product_id long")).count() == 0


def deliveries(seed):
    """Orders with NULL customers and gaps, repeated rows and repeated order ids, and their lines."""
    rng = random.Random(seed)
    orders, lines = [], []
    for k in range(260):
        user = rng.choice([None, *range(12)])
        row = (k, user, "prior", rng.randint(1, 14), 0, 1, rng.choice([None, 1.0, 2.5, 7.0, 30.0]))
        orders += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.1:
            orders.append((k, user, "prior", rng.randint(1, 14), 0, 2, 3.0))
        lines += [(k, rng.randint(1, 6), 1, 0) for _ in range(rng.randint(0, 4))]
    return orders, lines + lines[:20]


def test_next_basket_learns_and_keeps_held_out_baskets_apart(spark, sf001):
    tables = jobs.read_staging(spark, sf001)
    rows = next_basket_prediction(tables.orders, tables.prior, tables.train).cache()
    assert rows.count() == rows.select("order_id", "product_id").distinct().count()
    assert rows.where("probability is null or probability < 0 or probability > 1").count() == 0
    held = rows.where("bought is not null")
    base = held.agg(F.avg("bought")).first()[0]
    error, constant = held.agg(F.avg(F.pow(F.col("probability") - F.col("bought"), 2)), F.avg(F.pow(F.col("bought") - base, 2))).first()
    assert error < 0.95 * constant
    # Other held-out baskets give the same probabilities.
    held_out = tables.orders.where("eval_set = 'train' and user_id % 5 = 0").select("order_id").distinct()
    changed = tables.train.join(held_out, "order_id", "left_anti").union(
        held_out.select("order_id", F.lit(113).cast("long"), F.lit(1), F.lit(0)))
    again = next_basket_prediction(tables.orders, tables.prior, changed).select("order_id", "product_id", F.col("probability").alias("p"))
    assert rows.join(again, ["order_id", "product_id"]).where(F.abs(F.col("p") - F.col("probability")) < 1e-9).count() == rows.count()
    rows.unpersist()


def test_next_basket_moves_no_candidates_once_they_are_stored(spark, sf001):
    tables = jobs.read_staging(spark, sf001)
    rows = next_basket_prediction(tables.orders, tables.prior, tables.train)
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_next_basket_of_odd_rows(spark):
    orders = [(1, 5, "prior", 1, 0, 1, None), (1, 5, "prior", 1, 0, 1, None), (2, 5, "train", 2, 0, 1, 3.0), (2, 5, "test", 2, 0, 1, 3.0),
              (3, 6, "prior", 1, 0, 1, None), (4, 6, "test", 2, 0, 1, 3.0), (5, None, "prior", 1, 0, 1, None), (6, None, "test", 2, 0, 1, 1.0),
              (7, 7, " prior", 1, 0, 1, None), (8, 7, "test", 2, 0, 1, 1.0)]
    lines = [(1, 10, 1, 0), (1, 10, 1, 0), (1, 11, 2, 0), (3, 12, 1, 0), (5, 13, 1, 0), (7, 14, 1, 0)]
    got = next_basket_prediction(spark.createDataFrame(orders, ORDER), spark.createDataFrame(lines, LINE),
                                 spark.createDataFrame([(2, 10, 1, 1), (2, 99, 1, 0)], LINE)).collect()
    assert {tuple(r)[:3] for r in got} == {(2, 10, 1), (2, 11, 0), (4, 12, None)} and len(got) == 3


@pytest.mark.parametrize("small", [True, False])
def test_reports_by_name_join_the_catalogue_once(spark, scratch, monkeypatch, small):
    """A repeated product id counts twice, as in the fact, whatever the size of the catalogue."""
    monkeypatch.setattr(M, "MAX_BROADCAST_PRODUCT_BYTES", 1 << 20 if small else 0)
    products = [(1, "Loaf", 1, 1), (1, "Loaf", 1, 1), (2, "Loaf", 1, 1), (3, None, 1, 1), (4, None, 1, 1), (5, "Loaf", 2, 1)]
    lines = [(o, p, 1, o % 2) for o in range(1, 8) for p in (1, 2, 3, 4, 5) if (o + p) % 3]
    folder = write(scratch, {"departments": [(1, "food")], "aisles": [(1, "bread"), (2, "cake")], "products": products,
                             "basket_orders": [(o, o % 4, "prior", 1, 0, 9, None) for o in range(1, 8)],
                             "order_lines_prior": lines, "order_lines_train": []})
    fact = [(o, o % 4, {1: ("Loaf", "bread"), 2: ("Loaf", "bread"), 3: (None, "bread"), 4: (None, "bread"), 5: ("Loaf", "cake")}[p], r)
            for o, p, _, r in lines for _ in range(2 if p == 1 else 1)]
    group = lambda f: {k: f([x for x in fact if x[2] == k]) for k in {x[2] for x in fact}}
    top = {(r["product_name"], r["aisle"]): (r["orders"], r["items_sold"], r["unique_buyers"]) for r in jobs.kpi_top_products(spark, folder).collect()}
    assert top == group(lambda x: (len({o for o, *_ in x}), len(x), len({u for _, u, *_ in x})))
    again = {(r["product_name"], r["aisle"]): (r["nb_appearances"], r["nb_reorders"]) for r in jobs.reorder_top_products(spark, folder, 1).collect()}
    assert again == group(lambda x: (len(x), sum(r for *_, r in x)))
    reach = {(r["product_name"], r["aisle"]): r["penetration_pct"] for r in jobs.assortment_product_performance(spark, folder, 1).collect()}
    buyers = len({u for _, u, *_ in fact})
    assert reach == group(lambda x: pytest.approx(100 * len({u for _, u, *_ in x}) / buyers, abs=0.006))


def test_product_performance_reads_the_fact_once(spark, sf001):
    plan = jobs.assortment_product_performance(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_lines_prior.parquet") == 1


def test_time_profile_and_reorder_ranking(spark, sf001):
    fact = jobs.load_model(spark, sf001).fact.select(
        "order_id", "user_id", "order_dow", "order_hour_of_day", "product_name", "department", "reordered").toPandas()
    fact = fact.astype(object).where(fact.notna(), None)
    rows = jobs.order_time_profile(spark, sf001).collect()
    times = {(r["level"], r["order_dow"], r["order_hour_of_day"]): (r["day_name"], r["orders"]) for r in rows}
    want = defaultdict(set)
    for o, d, h in zip(fact["order_id"], fact["order_dow"], fact["order_hour_of_day"]):
        for key in (("hour", None, h), ("weekday", d, None), ("weekday_hour", d, h)):
            want[key].add(o)
    days = {0: "Dim", 1: "Lun", 2: "Mar", 3: "Mer", 4: "Jeu", 5: "Ven"}
    assert times == {k: (None if k[0] == "hour" else days.get(k[1], "Sam"), len(o)) for k, o in want.items()}

    groups = defaultdict(list)
    for name, department, again, user in zip(fact["product_name"], fact["department"], fact["reordered"], fact["user_id"]):
        groups[name, department].append((again, user))
    rates = {}
    for key, lines in groups.items():
        if len(lines) >= 50:
            flags = [a for a, _ in lines if a is not None]
            rate = float(int(Fraction(1000 * int(sum(flags)), len(lines)) + Fraction(1, 2))) / 10 if flags else None
            rates[key] = (len(lines), int(sum(flags)) if flags else None, rate, len({u for _, u in lines if u is not None}))
    order = [r[2] for r in rates.values() if r[2] is not None]
    want = {k: (*v, 1 + (sum(o > v[2] for o in order) if v[2] is not None else len(order))) for k, v in rates.items()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.product_reorder_ranking(spark, sf001).collect()}
    assert got == want and len(got) > 20
