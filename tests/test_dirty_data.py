"""Each quality check fires on the dirty variant made for it."""

import copy

import pytest

from cartlens.plans import jobs
import worked_example


def variant(tmp_path, change):
    data = copy.deepcopy(worked_example.tables())
    change(data)
    return worked_example.write(str(tmp_path), data)


def violations(spark, folder):
    return {r.check: r.violations for r in jobs.quality_report(spark, folder).collect()}


def _set(rows, idx, col, value):
    r = list(rows[idx])
    r[col] = value
    rows[idx] = tuple(r)


CASES = [
    ("repeat order 10", lambda d: d["basket_orders"].append(d["basket_orders"][9]),
     "chk_orders_grain_unique", 1),
    ("null user on order 4", lambda d: _set(d["basket_orders"], 3, 1, None), "chk_fact_lines_no_orphan_orders", 2),
    ("null name on product 1", lambda d: _set(d["products"], 0, 1, None), "chk_fact_lines_no_orphan_products", 2),
    ("cart position 0", lambda d: _set(d["order_lines_prior"], 0, 2, 0), "chk_add_to_cart_order_positive", 1),
    ("reordered 2", lambda d: _set(d["order_lines_prior"], 0, 3, 2), "chk_reordered_binary", 1),
    ("hour 24", lambda d: _set(d["basket_orders"], 9, 5, 24), "chk_order_hour_range", 1),
    ("weekday 7", lambda d: _set(d["basket_orders"], 9, 4, 7), "chk_order_dow_range", 1),
    ("aisle 99", lambda d: _set(d["products"], 6, 2, 99), "chk_products_no_orphan_aisle", 1),
    ("department 99", lambda d: _set(d["products"], 6, 3, 99), "chk_products_no_orphan_dept", 1),
]


@pytest.mark.parametrize("label,change,check,expected", CASES, ids=[c[0] for c in CASES])
def test_check_fires(spark, tmp_path, label, change, check, expected):
    v = violations(spark, variant(tmp_path, change))
    assert v[check] == expected
    assert all(n == 0 for name, n in v.items() if name != check)


def test_null_flag_passes_binary_check(spark, tmp_path):
    folder = variant(tmp_path, lambda d: _set(d["order_lines_prior"], 0, 3, None))
    assert violations(spark, folder)["chk_reordered_binary"] == 0


def test_fact_grain_and_orphans(spark, tmp_path):
    def change(d):
        d["order_lines_prior"].append(d["order_lines_prior"][0])
        d["order_lines_prior"].append((99, 1, 1, 0))
        d["order_lines_prior"].append((1, 99, 5, 0))
    folder = variant(tmp_path, change)
    assert [tuple(r) for r in jobs.chk_fact_grain_unique(spark, folder).collect()] == [(1,)]
    assert sorted(tuple(r) for r in jobs.orphan_lines(spark, folder).collect()) == [
        ("missing_order", 1), ("missing_product", 1)]
    v = violations(spark, folder)
    assert v["chk_fact_lines_no_orphan_orders"] == 0 and v["chk_fact_lines_no_orphan_products"] == 0


def test_time_labels_for_out_of_range(spark, tmp_path):
    def change(d):
        _set(d["basket_orders"], 9, 4, 7)
        _set(d["basket_orders"], 9, 5, 24)
    folder = variant(tmp_path, change)
    t = {(r.order_dow, r.order_hour_of_day): (r.day_name, r.time_slot)
         for r in jobs.dim_time(spark, folder).collect()}
    assert t[(7, 24)] == ("Samedi", "Nuit")


def test_invariants_on_generated_data(spark, sf001):
    depts = jobs.kpi_by_department(spark, sf001).collect()
    fact_rows = jobs.fact_order_lines(spark, sf001).count()
    assert sum(r.items_sold for r in depts) == fact_rows
    assert all(0 <= r.reorder_rate_pct <= 200 for r in jobs.reorder_by_department(spark, sf001).collect()
               if r.reorder_rate_pct is not None)
    customers = jobs.dim_customer(spark, sf001).count()
    assert sum(r.nb_clients for r in jobs.customer_segment_summary(spark, sf001).collect()) == customers
    tiers = jobs.assortment_long_tail(spark, sf001).collect()
    assert abs(sum(r.pct_orders for r in tiers) - 100) <= 0.5
    assert all(r.dept_a < r.dept_b for r in jobs.assortment_cross_selling(spark, sf001).collect())
    forbidden = ("email", "phone", "first_name", "last_name", "address", "birth")
    for df in (jobs.fact_order_lines(spark, sf001), jobs.dim_customer(spark, sf001)):
        assert not [c for c in df.columns if any(w in c for w in forbidden)]


def test_approx_measures_within_tolerance(spark, sf001):
    fact = jobs.load_model(spark, sf001).fact
    from pyspark.sql import functions as F
    exact = {r.department: r for r in fact.groupBy("department").agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("user_id").alias("u"),
        F.count_distinct("product_id").alias("p")).collect()}
    for r in jobs.approx_volume_measures(spark, sf001).collect():
        e = exact[r.department]
        for approx, truth in ((r.approx_orders, e.o), (r.approx_customers, e.u), (r.approx_products, e.p)):
            assert abs(approx - truth) <= 0.05 * truth


def test_load_contract_rejects(spark, tmp_path):
    def change(d):
        _set(d["aisles"], 0, 1, "a" * 101)
        _set(d["order_lines_prior"], 1, 3, None)
    folder = variant(tmp_path, change)
    got = {r.tbl: (r.rows_kept, r.rows_rejected) for r in jobs.enforce_contract(spark, folder).collect()}
    assert got["aisles"] == (4, 1) and got["order_lines_prior"] == (10, 1)
    assert got["basket_orders"] == (10, 0) and got["products"] == (7, 0)
