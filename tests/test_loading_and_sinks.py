"""CSV delivery loaders, stored outputs and restartable streams."""

import csv
import gzip
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlens.operators.model import Model
from cartlens.plans import jobs, sinks
from cartlens.sources import csv_files, schemas as S
from cartlens.sources.tables import read_staging
from cartlens.streaming import jobs as ST
import worked_example

# Made-up deliveries: quoted names with commas and doubled quotes, NULL literals, text in an
# integer field, a short row, a long row, a blank line, a repeated header and CR line ends.
DROP_A = {
    "orders.csv": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\r\n"
                  "1,7,prior,1,0,8,\r\n2,7,prior,2,3,9,4.5\r\n3,NULL,prior,1,2,10,\r\n"
                  "n/a,7,prior,3,1,1,2\r\n4,8,prior\r\n\r\n5,8,\"prior\",1,2,3,,9\r\n",
    "order_products__prior.csv": "order_id,product_id,add_to_cart_order,reordered\n1,10,1,0\n2,10,1,1\n"
                                 "order_id,product_id,add_to_cart_order,reordered\n2,11,2,\"NULL\"\n",
    "order_products__train.csv": "order_id,product_id,add_to_cart_order,reordered\n",
    "products.csv": 'product_id,product_name,aisle_id,department_id\n10,"Basil ""Genovese"", fresh",1,1\n'
                    '11,' + "x" * 501 + ',1,1\n',
    "aisles.csv": "aisle_id,aisle\n1,herbs\n",
    "departments.csv": "department_id,department\n1,produce\n",
}
DROP_B = {"orders.csv": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
                        "6,9,train,1,4,12,\n1x,9,prior,1,4,12,\n"}


def write_drops(root, drops, compress=False):
    for drop, files in drops.items():
        os.makedirs(os.path.join(root, drop), exist_ok=True)
        for name, text in files.items():
            path = os.path.join(root, drop, name + (".gz" if compress else ""))
            opener = gzip.open if compress else open
            with opener(path, "wb") as f:
                f.write(text.encode())


def brute_force_counts(drops):
    """Loaded and rejected lines per file by Python's csv module and the same typing rules."""
    out = {}
    for drop, files in drops.items():
        for name, text in files.items():
            schema = next(s for b, s in S.STAGING_FILES.values() if b == name)
            lines = [l for l in text.replace("\r\n", "\n").split("\n")[1:] if l.strip()]
            loaded = rejected = 0
            for fields in csv.reader(io.StringIO("\n".join(lines))):
                ok = len(fields) == len(schema.fields)
                if ok:
                    for value, field in zip(fields, schema.fields):
                        if value in ("", "NULL"):
                            continue
                        t = field.dataType.typeName()
                        if t in ("integer", "long") and not value.lstrip("+-").isdigit():
                            ok = False
                        if t == "double":
                            try:
                                float(value)
                            except ValueError:
                                ok = False
                loaded += ok
                rejected += not ok
            out[f"{drop}/{name}"] = (loaded, rejected)
    return out


def test_tolerant_load_matches_brute_force(spark, scratch):
    drops = {"drop_a": DROP_A, "drop_b": DROP_B}
    write_drops(f"{scratch}/in", drops)
    got = {r.file_name: (r.rows_loaded, r.rows_rejected)
           for r in csv_files.csv_tolerant_load(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert got == brute_force_counts(drops)
    names = [r.product_name for r in spark.read.parquet(f"{scratch}/out/stg_products").collect()]
    assert 'Basil "Genovese", fresh' in names


def test_cloud_load_applies_contract(spark, scratch):
    write_drops(f"{scratch}/in", {"drop_a": DROP_A, "drop_b": DROP_B}, compress=True)
    got = dict(tuple(r) for r in csv_files.cloud_stage_load(spark, f"{scratch}/in", f"{scratch}/raw").collect())
    # Order 3 has a NULL customer, order 5 one field too many; product 11's name is too long.
    assert got["STG_ORDERS"] == 3 and got["STG_PRODUCTS"] == 1
    assert got["STG_ORDER_PRODUCTS_PRIOR"] == 2


def test_typed_scan(spark, scratch):
    clean = {"drop_a": {k: v for k, v in worked_csv().items()}}
    write_drops(f"{scratch}/ok", clean)
    got = dict(tuple(r) for r in csv_files.csv_typed_scan(spark, f"{scratch}/ok", f"{scratch}/stg").collect())
    assert got["stg_orders"] == 10 and got["stg_products"] == 7 and got["stg_order_products_prior"] == 11
    write_drops(f"{scratch}/bad", {"drop_a": DROP_A})
    with pytest.raises(Exception):
        csv_files.csv_typed_scan(spark, f"{scratch}/bad", f"{scratch}/stg2").collect()
    os.makedirs(f"{scratch}/none/drop_a")
    with pytest.raises(FileNotFoundError):
        csv_files.csv_typed_scan(spark, f"{scratch}/none", f"{scratch}/stg3")


def worked_csv():
    t = worked_example.tables()

    def fmt(rows, header):
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
        return buf.getvalue()

    return {
        "orders.csv": fmt(t["basket_orders"], [f.name for f in S.ORDERS.fields]),
        "order_products__prior.csv": fmt(t["order_lines_prior"], [f.name for f in S.ORDER_LINES.fields]),
        "order_products__train.csv": fmt(t["order_lines_train"], [f.name for f in S.ORDER_LINES.fields]),
        "products.csv": fmt(t["products"], [f.name for f in S.PRODUCTS.fields]),
        "aisles.csv": fmt(t["aisles"], [f.name for f in S.AISLES.fields]),
        "departments.csv": fmt(t["departments"], [f.name for f in S.DEPARTMENTS.fields]),
    }


def test_incremental_copy_loads_each_file_once(spark, scratch):
    write_drops(f"{scratch}/in", {"drop_a": DROP_A}, compress=True)
    first = {tuple(r) for r in ST.stage_copy_incremental(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ck").collect()}
    write_drops(f"{scratch}/in", {"drop_b": DROP_B}, compress=True)
    again = {tuple(r) for r in ST.stage_copy_incremental(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ck").collect()}
    rerun = {tuple(r) for r in ST.stage_copy_incremental(spark, f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ck").collect()}
    assert first < again and again == rerun
    write_drops(f"{scratch}/all", {"drop_a": DROP_A, "drop_b": DROP_B}, compress=True)
    once = {tuple(r) for r in ST.stage_copy_incremental(spark, f"{scratch}/all", f"{scratch}/raw2", f"{scratch}/ck2").collect()}
    assert rerun == once
    assert ("drop_a/order_products__train.csv", 0, 0) in once  # a header-only file is still loaded


@pytest.fixture()
def example(tmp_path):
    return worked_example.write(str(tmp_path / "data"))


def test_materialize_twice_same_tables(spark, example, scratch):
    model = Model(read_staging(spark, example))
    first = {k: sorted(map(tuple, v.collect())) for k, v in sinks.materialize_model(model, scratch).items()}
    second = {k: sorted(map(tuple, v.collect())) for k, v in sinks.materialize_model(model, scratch).items()}
    assert first == second and len(first["fact_order_lines"]) == 16


def test_gated_build_exports_only_when_clean(spark, example, scratch, tmp_path):
    result = sinks.gated_build(Model(read_staging(spark, example)), f"{scratch}/m", f"{scratch}/x")
    assert result.passed
    counts = dict(tuple(r) for r in result.exports.collect())
    assert set(counts) == set(sinks.EXPORTS) and counts["dim_product"] == 7
    back = sinks.read_export(spark, f"{scratch}/x/dim_product", jobs.dim_product(spark, example).schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, jobs.dim_product(spark, example).collect()))
    data = worked_example.tables()
    data["basket_orders"].append(data["basket_orders"][9])
    dirty = worked_example.write(str(tmp_path / "dirty"), data)
    bad = sinks.gated_build(Model(read_staging(spark, dirty)), f"{scratch}/m2", f"{scratch}/x2")
    assert not bad.passed and bad.exports is None and not os.path.exists(f"{scratch}/x2")


def test_clustered_write_prunes(spark, example, scratch):
    fact = jobs.fact_order_lines(spark, example)
    stored = sinks.clustered_fact_write(fact, f"{scratch}/c")
    assert sorted(map(tuple, stored.select(*fact.columns).collect())) == sorted(map(tuple, fact.collect()))
    plan = stored.where(F.col("department_id") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "department_id" in plan


def test_views_readable_by_sql(spark, example):
    counts = dict(tuple(r) for r in sinks.publish_reporting_views(Model(read_staging(spark, example))).collect())
    assert set(counts) == set(sinks.VIEW_NAMES)
    assert spark.sql("SELECT count(*) FROM v_segment_summary").first()[0] == counts["v_segment_summary"]


def split_parquet(src, folder, name, parts):
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_streams_restart_to_batch_answer(spark, sf001, scratch):
    src, inbox = f"{scratch}/src", f"{scratch}/inbox"
    files = split_parquet(os.path.join(sf001, "basket_orders.parquet"), src, "basket_orders", 4)
    os.makedirs(inbox)
    out, ck = f"{scratch}/orders", f"{scratch}/ck"
    for i, f in enumerate(files):  # files arrive one by one; each run is a restart
        os.rename(f, os.path.join(inbox, os.path.basename(f)))
        ST.stream_order_ingest_dedup(ST.table_stream(spark, inbox, "basket_orders", S.ORDERS), out, ck)
        if i == 1:  # a rerun with nothing new changes nothing
            ST.stream_order_ingest_dedup(ST.table_stream(spark, inbox, "basket_orders", S.ORDERS), out, ck)
    got = spark.read.parquet(out)
    ids = [r.order_id for r in got.select("order_id").collect()]
    batch = spark.read.parquet(os.path.join(sf001, "basket_orders.parquet"))
    assert len(ids) == len(set(ids)) == batch.where("order_id IS NOT NULL").select("order_id").distinct().count()
    whole = got.select(*batch.columns).subtract(batch).count()
    assert whole == 0  # every kept row is one input row, never a mix


def test_hourly_runs_stream_matches_batch(spark, sf001, scratch):
    inbox = f"{scratch}/runs"
    split_parquet(os.path.join(sf001, "run_log.parquet"), inbox, "run_log", 3)
    ST.hourly_run_stats_stream(ST.table_stream(spark, inbox, "run_log", S.RUN_LOG, 1), f"{scratch}/r", f"{scratch}/ck")
    got = sorted(tuple(r) for r in ST.latest_result(spark, f"{scratch}/r").collect())
    log = spark.read.parquet(os.path.join(sf001, "run_log.parquet"))
    exp = sorted(tuple(r) for r in log.groupBy(F.date_trunc("hour", "start_time").alias("w")).agg(
        F.count("*"), F.count_if(F.col("status") == "SUCCESS"), F.sum("credits")).collect())
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(abs((g[3] or 0) - (e[3] or 0)) < 1e-9 for g, e in zip(got, exp))


def test_department_stream_matches_batch(spark, sf001, scratch):
    inbox = f"{scratch}/lines"
    split_parquet(os.path.join(sf001, "order_lines_prior.parquet"), inbox, "order_lines_prior", 3)
    split_parquet(os.path.join(sf001, "order_lines_train.parquet"), inbox, "order_lines_train", 2)
    s = read_staging(spark, sf001)
    ST.stream_department_kpis(ST.table_stream(spark, inbox, "order_lines_prior", S.ORDER_LINES, 1),
                              ST.table_stream(spark, inbox, "order_lines_train", S.ORDER_LINES, 1),
                              s.orders, s.products, s.aisles, s.departments, f"{scratch}/d", f"{scratch}/ck")
    got = sorted(tuple(r) for r in ST.department_kpis_result(spark, f"{scratch}/d").collect())
    fact = jobs.fact_order_lines(spark, sf001)
    exp = sorted(tuple(r) for r in fact.groupBy("department").agg(
        F.count("*"), F.count_distinct("order_id"), F.count_if(F.col("reordered") == 1)).collect())
    assert got == exp


def test_rejects_keep_line_numbers(spark, scratch):
    write_drops(f"{scratch}/in", {"drop_a": DROP_A})
    csv_files.csv_tolerant_load(spark, f"{scratch}/in", f"{scratch}/out").collect()
    rejects = spark.read.parquet(f"{scratch}/out/stg_orders").where("outcome = 'rejected'")
    got = {(r.file_name, r.line_no, r.reject_reason) for r in rejects.collect()}
    assert got == {("drop_a/orders.csv", 5, "type:order_id"), ("drop_a/orders.csv", 6, "field_count"),
                   ("drop_a/orders.csv", 8, "field_count")}


def test_line_numbers_across_blocks(spark, scratch):
    os.makedirs(f"{scratch}/d/drop_x")
    lines = [f"{i},{'x' * (i % 13)}" for i in range(1, 2001)]
    with open(f"{scratch}/d/drop_x/aisles.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = csv_files.read_delivery_lines(spark, [f"{scratch}/d/drop_x/aisles.csv"])
        assert numbered.count() == 2000
        got = sorted((r.line_no, r.line) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, start=1))


def test_department_stream_restart(spark, sf001, scratch):
    src, inbox = f"{scratch}/src", f"{scratch}/inbox"
    prior = split_parquet(os.path.join(sf001, "order_lines_prior.parquet"), src, "order_lines_prior", 4)
    train = split_parquet(os.path.join(sf001, "order_lines_train.parquet"), src, "order_lines_train", 2)
    os.makedirs(inbox)
    s = read_staging(spark, sf001)
    arrivals = [prior[:2] + train[:1], prior[2:] + train[1:]]
    for files in arrivals:  # the job stops after each arrival and is started again
        for f in files:
            os.rename(f, os.path.join(inbox, os.path.basename(f)))
        ST.stream_department_kpis(ST.table_stream(spark, inbox, "order_lines_prior", S.ORDER_LINES),
                                  ST.table_stream(spark, inbox, "order_lines_train", S.ORDER_LINES),
                                  s.orders, s.products, s.aisles, s.departments,
                                  f"{scratch}/d", f"{scratch}/ck")
    got = sorted(tuple(r) for r in ST.department_kpis_result(spark, f"{scratch}/d").collect())
    fact = jobs.fact_order_lines(spark, sf001)
    exp = sorted(tuple(r) for r in fact.groupBy("department").agg(
        F.count("*"), F.count_distinct("order_id"), F.count_if(F.col("reordered") == 1)).collect())
    assert got == exp


def test_result_stays_readable_while_the_next_is_written(spark, scratch):
    write = ST._replace_result(f"{scratch}/r")
    with pytest.raises(FileNotFoundError):
        ST.latest_result(spark, f"{scratch}/r")
    for batch in (9, 10):
        write(spark.range(batch), batch)
    failing = spark.range(3).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        write(failing, 11)
    assert ST.latest_result(spark, f"{scratch}/r").count() == 10


def test_department_stream_keeps_no_orders_in_task_memory(spark, sf001, scratch):
    s = read_staging(spark, sf001)
    ST.stream_department_kpis(ST.table_stream(spark, sf001, "order_lines_prior", S.ORDER_LINES),
                              ST.table_stream(spark, sf001, "order_lines_train", S.ORDER_LINES),
                              s.orders, s.products, s.aisles, s.departments, f"{scratch}/d", f"{scratch}/ck")
    assert os.path.isdir(f"{scratch}/ck/commits")
    assert "state" not in {name for _, folders, _ in os.walk(f"{scratch}/ck") for name in folders}


def test_stored_fact_needs_no_shuffle_per_order(spark, example, scratch):
    stored = sinks.materialize_model(Model(read_staging(spark, example)), f"{scratch}/m")
    baskets = stored["fact_order_lines"].groupBy("order_id").count()
    assert "Exchange" not in baskets._jdf.queryExecution().executedPlan().toString()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("cartlens_")]


def test_names_join_after_lines_are_clustered(spark, scratch, tmp_path):
    data = worked_example.tables()
    data["products"].append(data["products"][1])  # made up: a product delivered twice doubles its lines once
    model = Model(read_staging(spark, worked_example.write(str(tmp_path / "twice"), data)))
    assert not {"product_name", "aisle", "department"} & set(model.unnamed_fact.columns)
    stored = sinks.clustered_fact_write(model.unnamed_fact, f"{scratch}/c", products_dim=model.dim_product)
    want = sorted(map(repr, map(tuple, model.fact.collect())))
    assert sorted(map(repr, map(tuple, stored.select(*model.fact.columns).collect()))) == want


def test_exports_by_product_name_share_their_sums(spark, example, scratch):
    exports = sinks.export_tables(sinks.stored_model(Model(read_staging(spark, example)), f"{scratch}/m"))
    for name in ("kpi_top_products", "reorder_top_products"):
        assert "FileScan" not in exports[name]._jdf.queryExecution().executedPlan().toString()
