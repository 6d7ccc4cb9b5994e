"""Drops merged one after another against a full build of what is current. All rows are made up."""

import csv
import os

import pytest
from pyspark.sql import types as T

from cartlens.operators.model import Model
from cartlens.plans import refresh
from cartlens.sources import csv_files, published
from cartlens.sources.schemas import STAGING_FILES
from cartlens.sources.tables import staging_from_dict

BASE = {base: (table, schema) for table, (base, schema) in STAGING_FILES.items()}
CATALOGUE = {"products.csv": [(1, "Loaf", 1, 1), (2, 'Milk, "fresh"', 2, 2), (3, "Pear", 3, 1)],
             "aisles.csv": [(1, "bread"), (2, "milk"), (3, "fruit")], "departments.csv": [(1, "food"), (2, "dairy")]}
DROPS = {
    "d1": CATALOGUE | {
        "orders.csv": [(10, 1, "prior", 1, 0, 9, None), (11, 1, "train", 2, 3, 9, 4.0), (12, 2, "train", 1, 5, 20, None)],
        "order_products__prior.csv": [(10, 1, 1, 0), (10, 2, 2, 0), (10, 2, 2, 0)],
        "order_products__train.csv": [(11, 1, 1, 1), (11, 3, 2, 0), (12, 2, 1, 0), (77, 1, 1, 0)]},
    # Order 11 comes again as prior with another hour and one line fewer; lines of order 10 alone don't count.
    "d2": {"orders.csv": [(11, 1, "prior", 2, 3, 10, 4.0), (13, 1, "train", 3, 1, 8, 6.5), (13, 1, "train", 3, 1, 8, 6.5)],
           "order_products__prior.csv": [(11, 1, 1, 1), (10, 3, 1, 0)], "order_products__train.csv": [(13, 3, 1, 1)]},
    # A renamed and moved product changes old baskets; a drop without orders.csv is a drop too.
    "d3": {"products.csv": [(1, "Rye loaf", 2, 2), (4, None, 3, 1)], "departments.csv": [(2, "chilled")]},
    "d4": {"orders.csv": [(12, 2, "prior", 1, 5, 20, None)], "order_products__train.csv": []},
}


def deliver(root, drop):
    os.makedirs(f"{root}/{drop}")
    for base, rows in DROPS[drop].items():
        with open(f"{root}/{drop}/{base}", "w", newline="") as f:
            writer = csv.writer(f)
            writer.writerow([c.name for c in BASE[base][1].fields])
            writer.writerows([["" if v is None else v for v in r] for r in rows])


def expected(spark, drops):
    """One full build over the current tables, worked out drop by drop in plain Python."""
    now = {base: {} for base in BASE}
    for drop in drops:
        files = DROPS[drop]
        for base in ("orders.csv", "products.csv", "aisles.csv", "departments.csv"):
            for key in {r[0] for r in files.get(base, [])}:
                now[base][key] = [r for r in files[base] if r[0] == key]
        for key in {r[0] for r in files.get("orders.csv", [])}:
            for base in ("order_products__prior.csv", "order_products__train.csv"):
                now[base][key] = [r for r in files.get(base, []) if r[0] == key]
    tables = {BASE[b][0]: spark.createDataFrame([r for rows in found.values() for r in rows], T.StructType(BASE[b][1].fields))
              for b, found in now.items()}
    return Model(staging_from_dict(tables)).tables()


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_each_refresh_equals_a_full_build(spark, scratch):
    done = []
    for drop in DROPS:
        deliver(f"{scratch}/drops", drop)
        done.append(drop)
        got = refresh.refresh_model(spark, f"{scratch}/drops", f"{scratch}/out")
        want = expected(spark, done)
        assert {name: rows(df) for name, df in got.items()} == {name: rows(df) for name, df in want.items()}
    before = os.listdir(f"{scratch}/out/models")
    again = refresh.refresh_model(spark, f"{scratch}/drops", f"{scratch}/out")
    assert os.listdir(f"{scratch}/out/models") == before and rows(again["dim_customer"]) == rows(want["dim_customer"])


@pytest.mark.parametrize("stop_at", ["record", "publish"])
def test_a_stop_midway_changes_nothing(spark, scratch, monkeypatch, stop_at):
    """The job ends before a drop is recorded, or before the new model is published."""
    for drop in DROPS:
        deliver(f"{scratch}/drops", drop)

    def stop(*args):
        if stop_at == "publish" or args[2] == "d2":
            raise KeyboardInterrupt
        return real(*args)

    real = getattr(published, stop_at)
    monkeypatch.setattr(published, stop_at, stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_model(spark, f"{scratch}/drops", f"{scratch}/out")
    assert refresh.merged_drops(spark, f"{scratch}/out") == ({"d1"} if stop_at == "record" else set(DROPS))
    monkeypatch.undo()
    got = refresh.refresh_model(spark, f"{scratch}/drops", f"{scratch}/out")
    assert rows(got["fact_order_lines"]) == rows(expected(spark, DROPS)["fact_order_lines"])


def test_refresh_needs_orders(spark, scratch):
    deliver(f"{scratch}/drops", "d3")
    with pytest.raises(FileNotFoundError):
        refresh.refresh_model(spark, f"{scratch}/drops", f"{scratch}/out")


def test_a_bad_last_file_leaves_the_old_staging_set_whole(spark, scratch):
    deliver(f"{scratch}/drops", "d1")
    csv_files.csv_typed_scan(spark, f"{scratch}/drops", f"{scratch}/staging")
    before = {t: rows(df) for t, df in csv_files.staging_tables(spark, f"{scratch}/staging").items()}
    deliver(f"{scratch}/drops", "d2")
    with open(f"{scratch}/drops/d2/departments.csv", "w") as f:
        f.write("department_id,department\nfirst,food\n")
    with pytest.raises(Exception):
        csv_files.csv_typed_scan(spark, f"{scratch}/drops", f"{scratch}/staging")
    assert {t: rows(df) for t, df in csv_files.staging_tables(spark, f"{scratch}/staging").items()} == before
    assert len(before["stg_orders"]) == 3
