"""Exact values on the hand-checked data set, including row order where a report is sorted."""

import pytest
from cartlens.operators import kpis as K
from cartlens.operators import quality as Q
from cartlens.plans import jobs
import worked_example


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return worked_example.write(str(tmp_path_factory.mktemp("example")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_checks_pass(spark, example):
    report = rows(jobs.quality_report(spark, example))
    assert [r[0] for r in report] == list(Q.CHECK_NAMES)
    assert all(r[1] == 0 and r[2] == "OK" for r in report)
    assert rows(jobs.chk_fact_grain_unique(spark, example)) == [(0,)]


def test_dataset_summary(spark, example):
    assert rows(jobs.info_dataset_summary(spark, example)) == [
        ("aisles", 5), ("departments", 4), ("order_lines", 16), ("orders", 10), ("products", 7),
        ("users", 5)]


def test_kpi_global(spark, example):
    assert rows(jobs.kpi_global(spark, example)) == [(4, 8, 16, 2.0, 31.3, 21.1)]


def test_kpi_by_department(spark, example):
    assert rows(jobs.kpi_by_department(spark, example)) == [
        ("produce", 7, 8, 50.0, 25.0, 3, 2.7),
        ("dairy", 6, 6, 37.5, 50.0, 1, 6.0),
        ("bakery", 2, 2, 12.5, 0.0, 1, 2.0)]


def test_top_products_merge_ids_by_name(spark, example):
    first = rows(jobs.kpi_top_products(spark, example))[0]
    assert first == ("Apple", "produce", "fruit", 7, 7, 28.6, 4)


def test_basket_distribution(spark, example):
    assert rows(jobs.kpi_basket_distribution(spark, example)) == [
        (1, 3, 37.5), (2, 3, 37.5), (3, 1, 12.5), (4, 1, 12.5)]


def test_reorder_by_department_null_loyal(spark, example):
    bakery = [r for r in rows(jobs.reorder_by_department(spark, example)) if r[0] == "bakery"]
    assert bakery == [("bakery", 2, 0.0, None)]


def test_interval_distribution(spark, example):
    out = rows(jobs.reorder_interval_distribution(spark, example))
    assert [r[0] for r in out] == ["0-3 jours", "4-7 jours", "8-14 jours", "22-30 jours", "30+ jours"]
    assert all(r[1:] == (1, 20.0) for r in out)


def test_long_tail(spark, example):
    assert rows(jobs.assortment_long_tail(spark, example)) == [
        ("Top 10-30% produits", 1, 6, 37.5), ("Top 30-50% produits", 1, 5, 31.3),
        ("Longue traîne (50%+)", 3, 5, 31.3)]


def test_department_depth(spark, example):
    assert rows(jobs.assortment_by_department_depth(spark, example)) == [
        ("produce", 4, 2, 2.0, 8, 2.0), ("dairy", 1, 1, 1.0, 6, 6.0), ("bakery", 1, 1, 1.0, 2, 2.0)]


def test_retention(spark, example):
    assert rows(jobs.customer_cohort_retention(spark, example)) == [
        (0, 5, 100.0), (1, 4, 80.0), (2, 1, 20.0)]


def test_customers_line_weighted(spark, example):
    got = {r[0]: r for r in rows(jobs.dim_customer(spark, example))}
    assert set(got) == {1, 2, 3, 4}
    u1 = got[1]
    assert u1[1:3] == (3, 7) and u1[3] == pytest.approx(3.0) and u1[4] == 3
    assert u1[5] == pytest.approx(17 / 3) and u1[6] == pytest.approx(3 / 7) and u1[7] == 3
    assert got[2][3] == pytest.approx(13 / 5) and got[2][5] == pytest.approx(30.0)
    assert got[3][5] is None and got[3][6] == 0.0 and got[3][7] == 1
    assert got[4][3] == pytest.approx(5 / 3) and got[4][5] == pytest.approx(31.0)


def test_segments(spark, example):
    out = {r["user_id"]: r for r in jobs.customer_segments_rfm_proxy(spark, example).collect()}
    assert (out[1].f_score, out[1].m_score, out[1].r_score, out[1].segment) == (1, 1, 1, "Champions")
    assert (out[2].f_score, out[2].m_score, out[2].r_score, out[2].segment) == (2, 3, 2, "Clients réguliers")
    assert (out[3].f_score, out[3].m_score, out[3].r_score, out[3].segment) == (4, 4, 4, "Clients à risque")
    assert (out[4].f_score, out[4].m_score, out[4].r_score, out[4].segment) == (3, 2, 3, "Clients à risque")


def test_dow_week_start(spark, example):
    fact = jobs.load_model(spark, example).fact
    assert [r[0] for r in rows(K.kpi_by_dow(fact, week_start=1))] == [1, 2, 3, 5, 6, 0]
