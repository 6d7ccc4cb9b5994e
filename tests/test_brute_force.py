"""Reports without reference SQL, checked against independent pandas computations."""

import os
from collections import Counter

import pandas as pd
import pytest

from cartlens.plans import jobs


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_customer_base_summary(spark, sf001):
    customers = jobs.dim_customer(spark, sf001).toPandas()
    row = jobs.customer_base_summary(spark, sf001).first()
    assert row.customers == len(customers)
    assert row.avg_reorder_rate == pytest.approx(customers["reorder_rate"].dropna().mean(), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usage_by_resource(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    m = table(data_dir, "credit_metering")
    end = m["start_time"].max()
    w = m[(m["start_time"] >= end - pd.Timedelta(days=7)) & (m["start_time"] <= end)]
    exp = w.groupby("resource")[["credits", "credits_compute", "credits_services"]].sum(min_count=1)
    got = {r.resource: r for r in jobs.usage_by_resource(spark, data_dir).collect()}
    assert set(got) == set(exp.index)
    for res, e in exp.iterrows():
        g = got[res]
        for a, b in ((g.total_credits, e.credits), (g.credits_compute, e.credits_compute),
                     (g.credits_services, e.credits_services)):
            assert (a is None and pd.isna(b)) or a == pytest.approx(b, rel=1e-9)


def test_recent_runs_window(spark, sf001):
    log = table(sf001, "run_log")
    end = log["start_time"].max()
    ok = log[(log["status"] == "SUCCESS") & (log["start_time"] >= end - pd.Timedelta(hours=1))]
    ok = ok.sort_values(["start_time", "run_id"], ascending=[False, True]).head(10)
    got = [r.run_id for r in jobs.recent_successful_runs(spark, sf001).collect()]
    assert got == list(ok["run_id"])


def test_approx_product_reach(spark, sf001):
    fact = jobs.fact_order_lines(spark, sf001).select("product_id", "user_id").toPandas()
    lines = fact.groupby("product_id").size()
    buyers = fact.dropna().groupby("product_id")["user_id"].nunique()
    for r in jobs.approx_product_reach(spark, sf001).collect():
        assert r.lines == lines[r.product_id]
        truth = buyers.get(r.product_id, 0)
        assert abs(r.approx_buyers - truth) <= 0.05 * truth


def test_cap_prior_lines_is_a_sub_multiset(spark, sf001):
    prior = table(sf001, "order_lines_prior")
    whole = Counter(map(tuple, prior.astype(object).where(prior.notna(), None).values.tolist()))
    for n in (0, 1000, len(prior) + 5):
        rows = [tuple(r) for r in jobs.cap_prior_lines(spark, sf001, n).collect()]
        assert len(rows) == min(n, len(prior))
        got = Counter(rows)
        assert all(got[k] <= whole[k] for k in got)
