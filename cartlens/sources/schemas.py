"""Declared schemas of the delivered tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("elapsed_ms", T.DoubleType()),
    T.StructField("bytes_scanned", T.LongType()),
    T.StructField("credits", T.DoubleType()),
])

CREDIT_METERING = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("credits", T.DoubleType()),
    T.StructField("credits_compute", T.DoubleType()),
    T.StructField("credits_services", T.DoubleType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Staging table name -> (delivered CSV base name, schema).
STAGING_FILES = {
    "stg_orders": ("orders.csv", ORDERS),
    "stg_order_products_prior": ("order_products__prior.csv", ORDER_LINES),
    "stg_order_products_train": ("order_products__train.csv", ORDER_LINES),
    "stg_products": ("products.csv", PRODUCTS),
    "stg_aisles": ("aisles.csv", AISLES),
    "stg_departments": ("departments.csv", DEPARTMENTS),
}

# Load contract: columns that may be NULL, and the longest allowed strings in characters.
NULLABLE = {"days_since_prior_order"}
MAX_LENGTH = {"eval_set": 10, "product_name": 500, "aisle": 100, "department": 100}
