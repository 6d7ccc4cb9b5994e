"""A hand-checked grocery data set: band edges, two products sharing a name, a quoted name,
unsold products, an unsold department, orders without lines, NULL gaps, a quartile tie and
half-way rounding. All rows are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

DEPARTMENTS = [(1, "bakery"), (2, "dairy"), (3, "produce"), (4, "pets")]
AISLES = [(1, "bread"), (2, "milk"), (3, "fruit"), (4, "herbs"), (5, "cat food")]
PRODUCTS = [(1, "Loaf", 1, 1), (2, "Milk", 2, 2), (3, "Apple", 3, 3), (4, "Apple", 3, 3),
            (5, 'Basil "Genovese", fresh', 4, 3), (6, "Kibble", 5, 4), (7, "Pear", 3, 3)]
ORDERS = [
    (1, 1, "prior", 1, 0, 6, None), (2, 1, "prior", 2, 3, 11, 3.0), (3, 1, "train", 3, 3, 12, 7.0),
    (4, 2, "prior", 1, 6, 17, None), (5, 2, "train", 2, 1, 18, 30.0), (6, 3, "prior", 1, 0, 21, None),
    (7, 3, "test", 2, 0, 22, 14.0), (8, 4, "prior", 1, 2, 5, None), (9, 4, "prior", 2, 5, 0, 31.0),
    (10, 5, "test", 1, 4, 23, None),
]
PRIOR = [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 3, 0), (1, 5, 4, 0), (2, 2, 1, 1), (4, 2, 1, 0),
         (4, 3, 2, 0), (6, 4, 1, 0), (8, 3, 1, 0), (9, 3, 1, 1), (9, 2, 2, 0)]
TRAIN = [(3, 2, 1, 1), (3, 3, 2, 1), (5, 2, 1, 1), (5, 1, 2, 0), (5, 4, 3, 0)]

_SCHEMAS = {
    "departments": [("department_id", pa.int64()), ("department", pa.string())],
    "aisles": [("aisle_id", pa.int64()), ("aisle", pa.string())],
    "products": [("product_id", pa.int64()), ("product_name", pa.string()),
                 ("aisle_id", pa.int64()), ("department_id", pa.int64())],
    "basket_orders": [("order_id", pa.int64()), ("user_id", pa.int64()), ("eval_set", pa.string()),
                      ("order_number", pa.int32()), ("order_dow", pa.int32()),
                      ("order_hour_of_day", pa.int32()), ("days_since_prior_order", pa.float64())],
    "order_lines_prior": [("order_id", pa.int64()), ("product_id", pa.int64()),
                          ("add_to_cart_order", pa.int32()), ("reordered", pa.int32())],
    "order_lines_train": [("order_id", pa.int64()), ("product_id", pa.int64()),
                          ("add_to_cart_order", pa.int32()), ("reordered", pa.int32())],
}


def tables() -> dict[str, list[tuple]]:
    return {"departments": list(DEPARTMENTS), "aisles": list(AISLES), "products": list(PRODUCTS),
            "basket_orders": list(ORDERS), "order_lines_prior": list(PRIOR),
            "order_lines_train": list(TRAIN)}


def write(folder: str, data: dict[str, list[tuple]] | None = None) -> str:
    data = data or tables()
    os.makedirs(folder, exist_ok=True)
    for name, rows in data.items():
        fields = _SCHEMAS[name]
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        table = pa.table({f: pa.array(list(c), type=t) for (f, t), c in zip(fields, cols)})
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
