"""Reports as jobs: each reads the grocery tables under ``data_dir`` and returns one result.

Every job builds its own lazy plan from the delivered Parquet tables, so Spark prunes columns
and pushes filters into the scans; nothing is collected here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import assortment as A
from cartlens.operators import customers as C
from cartlens.operators import kpis as K
from cartlens.operators import measures as B
from cartlens.operators import model as M
from cartlens.operators import quality as Q
from cartlens.operators import repurchase as R
from cartlens.operators import usage as L
from cartlens.operators.associations import product_association_rules as product_rules
from cartlens.operators.cooccurrence import co_purchase_long
from cartlens.operators.core_range import core_range_selection as choose_core_range
from cartlens.operators.missions import shopping_missions as find_missions
from cartlens.operators.next_basket import next_basket_prediction as predict_next_basket
from cartlens.plans import sinks as W
from cartlens.plans.quarantine import build_with_quarantine as quarantine_and_build
from cartlens.session import checkpoint_root
from cartlens.sources import contract as X
from cartlens.sources import schemas as S
from cartlens.sources.tables import read_staging, read_table
from cartlens.streaming import jobs as ST


def load_model(spark: SparkSession, data_dir: str) -> M.Model:
    return M.Model(read_staging(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).fact


# Dimensional model
def dim_product(spark, data_dir):
    return load_model(spark, data_dir).dim_product


def dim_time(spark, data_dir):
    return load_model(spark, data_dir).dim_time


def order_lines_union(spark, data_dir):
    return load_model(spark, data_dir).lines


def fact_order_lines(spark, data_dir):
    return _fact(spark, data_dir)


def dim_customer(spark, data_dir):
    return load_model(spark, data_dir).dim_customer


def cap_prior_lines(spark, data_dir, n: int = 300_000):
    return M.cap_prior_lines(read_staging(spark, data_dir).prior, n)


# Quality
def chk_orders_grain_unique(spark, data_dir):
    return Q.chk_orders_grain_unique(read_staging(spark, data_dir).orders)


def chk_fact_lines_no_orphan_orders(spark, data_dir):
    return Q.chk_fact_lines_no_orphan_orders(_fact(spark, data_dir))


def chk_fact_lines_no_orphan_products(spark, data_dir):
    return Q.chk_fact_lines_no_orphan_products(_fact(spark, data_dir))


def chk_add_to_cart_order_positive(spark, data_dir):
    return Q.chk_add_to_cart_order_positive(_fact(spark, data_dir))


def chk_reordered_binary(spark, data_dir):
    return Q.chk_reordered_binary(_fact(spark, data_dir))


def chk_order_hour_range(spark, data_dir):
    return Q.chk_order_hour_range(read_staging(spark, data_dir).orders)


def chk_order_dow_range(spark, data_dir):
    return Q.chk_order_dow_range(read_staging(spark, data_dir).orders)


def chk_products_no_orphan_aisle(spark, data_dir):
    s = read_staging(spark, data_dir)
    return Q.chk_products_no_orphan_aisle(s.products, s.aisles)


def chk_products_no_orphan_dept(spark, data_dir):
    s = read_staging(spark, data_dir)
    return Q.chk_products_no_orphan_dept(s.products, s.departments)


def chk_fact_grain_unique(spark, data_dir):
    return Q.chk_fact_grain_unique(_fact(spark, data_dir))


def quality_report(spark, data_dir):
    return Q.quality_report(load_model(spark, data_dir))


def cloud_quality_checks(spark, data_dir):
    return Q.cloud_quality_checks(load_model(spark, data_dir))


def orphan_lines(spark, data_dir):
    return Q.orphan_lines(load_model(spark, data_dir))


def info_dataset_summary(spark, data_dir):
    return Q.info_dataset_summary(load_model(spark, data_dir))


def table_row_counts(spark, data_dir):
    return Q.table_row_counts(load_model(spark, data_dir))


# KPIs
def kpi_global(spark, data_dir):
    return K.kpi_global(_fact(spark, data_dir))


def kpi_by_department(spark, data_dir):
    m = load_model(spark, data_dir)
    return K.kpi_by_department(m.fact)


def kpi_by_aisle(spark, data_dir):
    m = load_model(spark, data_dir)
    return K.kpi_by_aisle(m.fact)


def kpi_top_products(spark, data_dir, n: int = 30):
    m = load_model(spark, data_dir)
    return K.kpi_top_products(m.named_fact, n, m.names)


def kpi_by_dow(spark, data_dir):
    return K.kpi_by_dow(_fact(spark, data_dir))


def kpi_by_hour(spark, data_dir):
    return K.kpi_by_hour(_fact(spark, data_dir))


def order_time_profile(spark, data_dir):
    return K.order_time_profile(_fact(spark, data_dir))


def kpi_basket_distribution(spark, data_dir):
    return K.kpi_basket_distribution(_fact(spark, data_dir))


def customer_base_summary(spark, data_dir):
    return K.customer_base_summary(load_model(spark, data_dir).dim_customer)


# Repurchase
def reorder_by_department(spark, data_dir):
    return R.reorder_by_department(_fact(spark, data_dir))


def reorder_top_products(spark, data_dir, min_lines: int = 50, n: int = 20):
    m = load_model(spark, data_dir)
    return R.reorder_top_products(m.named_fact, min_lines, n, m.names)


def reorder_new_vs_loyal_customers(spark, data_dir):
    return R.reorder_new_vs_loyal_customers(load_model(spark, data_dir).dim_customer)


def reorder_interval_distribution(spark, data_dir):
    return R.reorder_interval_distribution(read_staging(spark, data_dir).orders)


def product_repurchase_cycle(spark, data_dir):
    m = load_model(spark, data_dir)
    return R.product_repurchase_cycle(m.staging.orders, m.lines, m.staging.products)


def product_reorder_ranking(spark, data_dir, min_lines: int = 50):
    return R.product_reorder_ranking(_fact(spark, data_dir), min_lines)


def next_basket_prediction(spark, data_dir):
    s = read_staging(spark, data_dir)
    return predict_next_basket(s.orders, s.prior, s.train)


def department_reorder_benchmark(spark, data_dir, top_n: int | None = None, threshold: float = 60):
    m = load_model(spark, data_dir)
    return R.department_reorder_benchmark(m.fact, top_n, threshold)


# Assortment
def assortment_product_performance(spark, data_dir, min_orders: int = 20):
    m = load_model(spark, data_dir)
    return A.assortment_product_performance(m.named_fact, min_orders, m.names)


def assortment_long_tail(spark, data_dir):
    return A.assortment_long_tail(_fact(spark, data_dir))


def assortment_by_department_depth(spark, data_dir):
    m = load_model(spark, data_dir)
    return A.assortment_by_department_depth(m.dim_product, m.fact)


def assortment_cross_selling(spark, data_dir, min_orders: int = 100, n: int = 15):
    m = load_model(spark, data_dir)
    return A.assortment_cross_selling(m.fact, "department", min_orders, n)


def aisle_cross_selling(spark, data_dir, min_orders: int = 100, n: int = 15):
    m = load_model(spark, data_dir)
    return A.aisle_cross_selling(m.fact, min_orders, n)


def cross_selling_pair_share(spark, data_dir, min_orders: int = 1000, n: int = 20):
    m = load_model(spark, data_dir)
    return A.cross_selling_pair_share(m.fact, min_orders, n)


def product_pareto_ranks(spark, data_dir):
    return A.product_pareto_ranks(_fact(spark, data_dir))


def product_association_rules(spark, data_dir, min_support: float = 0.01, min_confidence: float = 0.2):
    return product_rules(_fact(spark, data_dir), min_support, min_confidence)


# Customers
def customer_segments_rfm_proxy(spark, data_dir):
    return C.customer_segments_rfm_proxy(load_model(spark, data_dir).dim_customer)


def customer_segment_summary(spark, data_dir):
    return C.customer_segment_summary(load_model(spark, data_dir).dim_customer)


def customer_cohort_retention(spark, data_dir, max_offset: int = 10):
    return C.customer_cohort_retention(read_staging(spark, data_dir).orders, max_offset)


def customer_order_offsets(spark, data_dir):
    return C.customer_order_offsets(read_staging(spark, data_dir).orders)


# Sliceable measures
def volume_measures(spark, data_dir):
    return B.volume_measures(_fact(spark, data_dir))


def reorder_rate_measure(spark, data_dir):
    return B.reorder_rate_measure(_fact(spark, data_dir))


def products_per_aisle_measure(spark, data_dir):
    return B.products_per_aisle_measure(_fact(spark, data_dir))


def order_share_measure(spark, data_dir):
    return B.order_share_measure(_fact(spark, data_dir))


def orders_per_customer_measure(spark, data_dir):
    return B.orders_per_customer_measure(_fact(spark, data_dir))


def slice_fact(spark, data_dir, filters: B.Slice | None = None):
    m = load_model(spark, data_dir)
    return B.slice_fact(m.fact, filters, m.dim_customer)


def department_day_matrix(spark, data_dir):
    return B.department_day_matrix(_fact(spark, data_dir))


def co_purchase_matrix(spark, data_dir):
    m = load_model(spark, data_dir)
    return co_purchase_long(m.fact)


def approx_volume_measures(spark, data_dir):
    return B.approx_volume_measures(_fact(spark, data_dir))


def approx_product_reach(spark, data_dir):
    return B.approx_product_reach(_fact(spark, data_dir))


# Usage logs
def recent_successful_runs(spark, data_dir):
    return L.recent_successful_runs(read_table(spark, data_dir, "run_log", S.RUN_LOG))


def usage_by_resource(spark, data_dir):
    return L.usage_by_resource(read_table(spark, data_dir, "credit_metering", S.CREDIT_METERING))


# Stored outputs and streams. Each job keeps its tables and progress in a folder under the
# session's shared checkpoint folder, keyed by the input folder, so a rerun replaces or resumes
# the same tables.


# Layout version of the job folders: a new layout never resumes state written by an older one.
LAYOUT_VERSION = 5


def work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's folder under the shared checkpoint folder, stable for one input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cartlens/v{LAYOUT_VERSION}/{job}/{key}"


def materialize_model(spark, data_dir):
    stored = W.materialize_model(load_model(spark, data_dir), work_dir(spark, "model", data_dir))
    return Q.row_counts(stored)


def clustered_fact_write(spark, data_dir):
    m = load_model(spark, data_dir)
    path = work_dir(spark, "clustered_fact", data_dir)
    stored = (W.clustered_fact_write(m.unnamed_fact, path, products_dim=m.dim_product) if m.small_catalogue
              else W.clustered_fact_write(m.fact, path))
    return W.clustered_partition_counts(stored)


def csv_export_bundle(spark, data_dir):
    # Thirteen results read the model: stored once, its joins run once.
    model = W.stored_model(load_model(spark, data_dir), work_dir(spark, "exported_model", data_dir))
    return W.csv_export_bundle(model, work_dir(spark, "exports", data_dir))


def gated_build(spark, data_dir):
    root = work_dir(spark, "gated_build", data_dir)
    return W.gated_build(load_model(spark, data_dir), f"{root}/model", f"{root}/exports").report


def build_with_quarantine(spark, data_dir):
    return quarantine_and_build(read_staging(spark, data_dir), work_dir(spark, "quarantine", data_dir))


def publish_reporting_views(spark, data_dir):
    return W.publish_reporting_views(load_model(spark, data_dir))


def enforce_contract(spark, data_dir):
    s = read_staging(spark, data_dir)
    tables = {"basket_orders": s.orders, "order_lines_prior": s.prior, "order_lines_train": s.train,
              "products": s.products, "aisles": s.aisles, "departments": s.departments}
    return X.enforce_contract(tables, work_dir(spark, "contract", data_dir))


def stream_order_ingest_dedup(spark, data_dir):
    root = work_dir(spark, "order_ingest", data_dir)
    stream = ST.table_stream(spark, data_dir, "basket_orders", S.ORDERS)
    ST.stream_order_ingest_dedup(stream, f"{root}/orders", f"{root}/_progress")
    return spark.read.parquet(f"{root}/orders")


def stream_department_kpis(spark, data_dir):
    root = work_dir(spark, "department_kpis", data_dir)
    s = read_staging(spark, data_dir)
    prior = ST.table_stream(spark, data_dir, "order_lines_prior", S.ORDER_LINES)
    train = ST.table_stream(spark, data_dir, "order_lines_train", S.ORDER_LINES)
    ST.stream_department_kpis(prior, train, s.orders, s.products, s.aisles, s.departments,
                              f"{root}/result", f"{root}/_progress")
    return ST.department_kpis_result(spark, f"{root}/result")


def hourly_run_stats_stream(spark, data_dir):
    root = work_dir(spark, "hourly_runs", data_dir)
    stream = ST.table_stream(spark, data_dir, "run_log", S.RUN_LOG)
    ST.hourly_run_stats_stream(stream, f"{root}/result", f"{root}/_progress")
    return ST.latest_result(spark, f"{root}/result").orderBy("window_start")


def core_range_selection(spark, data_dir, n: int = 30):
    m = load_model(spark, data_dir)
    return choose_core_range(m.fact, m.dim_product, n)


def shopping_missions(spark, data_dir, k: int = 6):
    m = load_model(spark, data_dir)
    return find_missions(m.fact, m.staging.departments, f"{work_dir(spark, 'missions', data_dir)}/profiles", k)


# Report variants used by the charts and the BI guide.
def weekday_orders_monday_first(spark, data_dir):
    """Orders, items and basket size per weekday, in a week that starts on Monday."""
    return K.kpi_by_dow(_fact(spark, data_dir), week_start=1)


def department_reorder_top12(spark, data_dir):
    """The reorder benchmark over the twelve departments with the most items."""
    m = load_model(spark, data_dir)
    return R.department_reorder_benchmark(m.fact, top_n=12)


def basket_size_head(spark, data_dir, n: int = 20):
    """The ``n`` smallest basket sizes with their share of all orders (shares not rescaled)."""
    return K.kpi_basket_distribution(_fact(spark, data_dir)).limit(n)


def cross_selling_pair_labels(spark, data_dir, n: int = 10):
    """The ``n`` department pairs most often bought together, each as one ``a + b`` label."""
    m = load_model(spark, data_dir)
    pairs = A.assortment_cross_selling(m.fact, n=n)
    return pairs.select(F.concat_ws(" + ", "dept_a", "dept_b").alias("pair"), "co_orders", "pct_baskets")


def top_products_bi(spark, data_dir):
    """The twenty most sold product names, as the BI top-products visual shows them."""
    m = load_model(spark, data_dir)
    return K.kpi_top_products(m.named_fact, 20, m.names)


def second_order_rate(spark, data_dir):
    """Share of customers who come back for a second order."""
    return C.second_order_rate(read_staging(spark, data_dir).orders)


def aisle_reorder_benchmark(spark, data_dir):
    return R.aisle_reorder_benchmark(load_model(spark, data_dir).fact)


def department_hour_matrix(spark, data_dir):
    return B.department_hour_matrix(load_model(spark, data_dir).fact)


def customer_scatter(spark, data_dir):
    """Orders, basket size, reorder rate and segment of every customer, for a scatter plot."""
    return customer_segments_rfm_proxy(spark, data_dir).select(
        "user_id", "total_orders", "avg_basket_size", "reorder_rate", "segment")
