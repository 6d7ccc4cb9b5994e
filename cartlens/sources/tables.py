"""Readers for the delivered Parquet tables, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import schemas as S


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with a declared schema when one is given.

    Only the columns a query uses are read: Catalyst prunes the others at the scan, and
    filters are pushed into the Parquet reader.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Staging:
    """The six staging tables of one delivery."""

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_order_products_prior": self.prior,
            "stg_order_products_train": self.train,
            "stg_products": self.products,
            "stg_aisles": self.aisles,
            "stg_departments": self.departments,
        }


def read_staging(spark: SparkSession, data_dir: str) -> Staging:
    """The grocery tables as delivered: basket_orders, both line files and the catalogue."""
    return Staging(
        orders=read_table(spark, data_dir, "basket_orders", S.ORDERS),
        prior=read_table(spark, data_dir, "order_lines_prior", S.ORDER_LINES),
        train=read_table(spark, data_dir, "order_lines_train", S.ORDER_LINES),
        products=read_table(spark, data_dir, "products", S.PRODUCTS),
        aisles=read_table(spark, data_dir, "aisles", S.AISLES),
        departments=read_table(spark, data_dir, "departments", S.DEPARTMENTS),
    )


def staging_from_dict(tables: dict[str, DataFrame]) -> Staging:
    return Staging(
        orders=tables["stg_orders"],
        prior=tables["stg_order_products_prior"],
        train=tables["stg_order_products_train"],
        products=tables["stg_products"],
        aisles=tables["stg_aisles"],
        departments=tables["stg_departments"],
    )
