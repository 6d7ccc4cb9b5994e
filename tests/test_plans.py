"""The physical plans keep the shape the reports rely on at scale."""

import os
import re

from cartlens.operators import kpis as K
from cartlens.operators import model as M
from cartlens.operators import quality as Q
from cartlens.plans import jobs


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_shape(spark, sf001):
    plan = plan_of(jobs.fact_order_lines(spark, sf001))
    assert "SortMergeJoin [order_id" in plan  # orders are shuffle-joined, never broadcast
    assert "BroadcastHashJoin [product_id" in plan  # the catalogue is broadcast
    broadcasts = plan.split("BroadcastExchange")[1:]
    assert not any("order_lines" in b.split("Exchange hashpartitioning")[0] for b in broadcasts)


def test_order_grain_rollup_needs_no_exchange(spark, sf001):
    fact = jobs.load_model(spark, sf001).fact
    plan = plan_of(K.order_rollup(fact, ["department"]))
    # Only the two join inputs are shuffled: the (department, order) rollup reuses the join's
    # partitioning by order.
    assert plan.count("Exchange hashpartitioning") == 2


def test_orphan_lines_never_shuffle_by_product(spark, sf001):
    plan = plan_of(Q.orphan_lines(jobs.load_model(spark, sf001)))
    assert "hashpartitioning(product_id" not in plan


def test_jobs_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.kpi_by_dow(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert os.path.basename(sf001) == "sf0.01"


def test_names_stay_out_of_the_order_shuffle(spark, sf001):
    plan = plan_of(jobs.fact_order_lines(spark, sf001))
    # The catalogue joins above the order join, so the plan names it first.
    assert plan.index("BroadcastHashJoin [product_id") < plan.index("SortMergeJoin [order_id")


def test_department_kpis_count_orders_in_place(spark, sf001):
    plan = plan_of(jobs.kpi_by_department(spark, sf001))
    assert "Expand" not in plan
    assert plan.count("SortMergeJoin [order_id") == plan.count("Window [row_number")


def test_order_join_gets_more_parts_as_lines_grow(spark, sf001, monkeypatch):
    rows = jobs.fact_order_lines(spark, sf001).count()
    monkeypatch.setattr(M, "LINE_BYTES_PER_TASK", M.stored_bytes(jobs.load_model(spark, sf001).lines) // 40)
    fact = jobs.fact_order_lines(spark, sf001)
    assert fact.rdd.getNumPartitions() >= 40 and fact.count() == rows


def test_orphan_lines_get_more_parts_as_lines_grow(spark, sf001, monkeypatch):
    before = sorted(jobs.orphan_lines(spark, sf001).collect())
    monkeypatch.setattr(M, "LINE_BYTES_PER_TASK", M.stored_bytes(jobs.load_model(spark, sf001).lines) // 40)
    orphans = jobs.orphan_lines(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan_of(orphans) and sorted(orphans.collect()) == before


def test_order_offsets_get_more_parts_as_orders_grow(spark, sf001, monkeypatch):
    before = jobs.second_order_rate(spark, sf001).collect()
    monkeypatch.setattr(M, "LINE_BYTES_PER_TASK", M.stored_bytes(jobs.read_staging(spark, sf001).orders) // 40)
    rate = jobs.second_order_rate(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan_of(rate) and rate.collect() == before


def test_repurchases_move_lines_to_their_customer_once(spark, sf001):
    plan = plan_of(jobs.product_repurchase_cycle(spark, sf001))
    assert not re.search(r"hashpartitioning\([^)]*user_id[^)]*product_id", plan)
