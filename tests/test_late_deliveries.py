"""Deliveries that come late, in parts or incomplete, exports with edge blanks, and added reports."""

import os

from pyspark.sql import functions as F

from cartlens.plans import jobs, sinks
from cartlens.sources import csv_files
from cartlens.sources import schemas as S
from cartlens.streaming import jobs as streams


def write(path, text, days_old=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    if days_old:
        then = os.path.getmtime(path) - days_old * 86400
        os.utime(path, (then, then))


ORDERS = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"


def test_a_drop_with_only_orders_fills_all_raw_tables(spark, scratch):
    write(f"{scratch}/drops/a/orders.csv", ORDERS + "1,1,prior,1,0,10,\n")
    counts = {r["tbl"]: r["n"] for r in csv_files.cloud_stage_load(spark, f"{scratch}/drops", f"{scratch}/raw").collect()}
    assert len(counts) == 6 and sum(counts.values()) == 1
    assert len(csv_files.raw_tables(spark, f"{scratch}/raw")) == 6
    assert sinks.cloud_model_build(spark, f"{scratch}/raw", f"{scratch}/model").count() == 4


def test_old_files_are_copied_too(spark, scratch):
    copy = lambda: streams.stage_copy_incremental(spark, f"{scratch}/drops", f"{scratch}/raw", f"{scratch}/progress")
    write(f"{scratch}/drops/a/orders.csv", ORDERS + "1,1,prior,1,0,10,\n")
    assert [tuple(r) for r in copy().collect()] == [("a/orders.csv", 1, 0)]
    write(f"{scratch}/drops/b/orders.csv", ORDERS + "2,1,prior,2,0,10,3\n", days_old=30)
    assert [tuple(r) for r in copy().collect()] == [("a/orders.csv", 1, 0), ("b/orders.csv", 1, 0)]


def test_tables_stored_as_part_files_are_streamed(spark, sf001, scratch):
    orders = spark.read.schema(S.ORDERS).parquet(f"{sf001}/basket_orders.parquet")
    orders.repartition(3).write.parquet(f"{scratch}/in/basket_orders.parquet")
    stream = streams.table_stream(spark, f"{scratch}/in", "basket_orders", S.ORDERS)
    streams.stream_order_ingest_dedup(stream, f"{scratch}/out", f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/out").count() == orders.select("order_id").distinct().count()


def test_export_keeps_blanks_and_empty_texts(spark, scratch):
    rows = [(" Loaf ", 1), ("", 2), (None, 3), ('say "hi", then', 4)]
    df = spark.createDataFrame(rows, "name string, n int")
    sinks.write_export(df, f"{scratch}/x")
    assert sorted(map(tuple, sinks.read_export(spark, f"{scratch}/x", df.schema).collect()), key=lambda r: r[1]) == rows


def test_clustered_fact_keeps_its_types(spark, sf001, scratch):
    fact = jobs.load_model(spark, sf001).fact
    stored = sinks.clustered_fact_write(fact, f"{scratch}/fact", partitions=2)
    assert dict(stored.dtypes) == dict(fact.dtypes) and stored.count() == fact.count()


def test_added_reports(spark, sf001):
    fact = jobs.load_model(spark, sf001).fact
    rows = jobs.aisle_reorder_benchmark(spark, sf001).collect()
    rates = [r["reorder_rate_pct"] for r in rows if r["reorder_rate_pct"] is not None]
    assert all(abs(r["benchmark_pct"] - sum(rates) / len(rates)) < 1e-9 for r in rows)
    morning = {r["department"]: r["matin"] for r in jobs.department_hour_matrix(spark, sf001).collect()}
    want = fact.where("order_hour_of_day between 6 and 11 and order_dow is not null").groupBy("department").agg(
        F.avg((F.col("reordered") == 1).cast("int")).alias("rate")).collect()
    assert all(abs(morning[r["department"]] - r["rate"]) < 1e-12 for r in want)
    assert jobs.customer_scatter(spark, sf001).count() == fact.select("user_id").distinct().count()
