"""Stored outputs: model tables, a pruning-friendly fact layout, CSV exports, the gated build
and SQL reporting views.

Every writer takes its target folder as an argument. Writes replace the target whole, so a
rerun (or a run after a failed one) leaves the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.keys import join_on_keys
from cartlens.operators import assortment as A
from cartlens.operators import customers as C
from cartlens.operators import kpis as K
from cartlens.operators import quality as Q
from cartlens.operators import repurchase as R
from cartlens.operators.model import FACT_COLUMNS, PRODUCT_KEYS, Model, order_parts, with_name_groups
from cartlens.operators.quality import row_counts
from cartlens.session import checkpoint_root
from cartlens.sources.tables import staging_from_dict


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_by_order(df: DataFrame, path: str, parts: int) -> DataFrame:
    """Write ``df`` as Parquet in ``parts`` buckets by ``order_id`` and read it back as such, so that steps per
    order need no shuffle. The table's name is only needed to read the buckets and is given up again."""
    spark = df.sparkSession
    name = f"cartlens_{uuid.uuid4().hex}"
    (df.write.mode("overwrite").bucketBy(parts, "order_id").option("path", path).option("compression", "zstd")
     .format("parquet").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay: the table is external
    return stored


def materialize_model(model: Model, target: str) -> dict[str, DataFrame]:
    """Write dim_product, dim_time, fact_order_lines and dim_customer under ``target``, each
    replacing its earlier version, and return the stored tables read back.

    The customer dimension is computed from the stored fact, so the fact's joins run once. The fact is
    stored by order, so no line is shuffled for it again.
    """
    root = target.rstrip("/")
    stored = {
        "dim_product": _write_parquet(model.dim_product, f"{root}/dim_product"),
        "dim_time": _write_parquet(model.dim_time, f"{root}/dim_time"),
        "fact_order_lines": _write_by_order(model.fact, f"{root}/fact_order_lines", order_parts(model.lines)),
    }
    from cartlens.operators.model import dim_customer
    stored["dim_customer"] = _write_parquet(dim_customer(stored["fact_order_lines"]),
                                            f"{root}/dim_customer")
    return stored


def stored_row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    return row_counts(stored)


def clustered_fact_write(fact: DataFrame, path: str,
                         by: tuple[str, str] = ("department_id", "order_dow"),
                         partitions: int | None = None, products_dim: DataFrame | None = None) -> DataFrame:
    """Store the fact partitioned by ``by`` so that readers filtering on those columns skip the
    other folders, and return the stored fact read back.

    Rows are range-partitioned on (``by``, order_id) before the write: each task then holds
    only a few folder values (few files per task), and a department holding a third of all
    lines is split across several tasks instead of landing in one.

    Lines may come without names (:attr:`Model.unnamed_fact`): they are then looked up in a small
    ``products_dim`` after the lines have moved.
    """
    spark = fact.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sorted by order too, a basket's repeated values take next to no space in the files.
    laid_out = fact.repartitionByRange(n, *by, "order_id").sortWithinPartitions(*by, "order_id")
    if products_dim is not None:
        laid_out = laid_out.join(F.broadcast(products_dim), ["product_id", "department_id"]).select(*FACT_COLUMNS)
    laid_out.write.mode("overwrite").partitionBy(*by).option("compression", "zstd").parquet(path)
    # Folder names carry no types, so the fact's own schema decides them.
    order = [c for c in laid_out.columns if c not in by] + list(by)
    return spark.read.schema(laid_out.schema).parquet(path).select(order)


def clustered_partition_counts(stored: DataFrame,
                               by: tuple[str, str] = ("department_id", "order_dow")) -> DataFrame:
    """Lines per stored (department_id, order_dow) folder."""
    return stored.groupBy(*by).agg(F.count(F.lit(1)).alias("lines")).orderBy(*by)


# The reporting results exported for BI tools, in export order.
EXPORTS = (
    "dim_product", "dim_customer", "dim_time", "kpi_by_department", "kpi_by_aisle",
    "kpi_top_products", "kpi_by_dow", "kpi_by_hour", "reorder_by_department",
    "reorder_top_products", "customer_segment_summary", "assortment_long_tail",
    "assortment_cross_selling",
)
# Exports that grow with the data rather than with the catalogue or a report's size.
_LARGE_EXPORTS = {"dim_customer"}


def export_tables(model: Model) -> dict[str, DataFrame]:
    fact = model.fact
    # Two exports read the sums per product name, one row each: added up once.
    checkpoint_root(fact.sparkSession)
    sums = K.product_name_sums(model.named_fact, model.names).drop("r_ones").checkpoint()
    return {
        "dim_product": model.dim_product,
        "dim_customer": model.dim_customer,
        "dim_time": model.dim_time,
        "kpi_by_department": K.kpi_by_department(fact),
        "kpi_by_aisle": K.kpi_by_aisle(fact),
        "kpi_top_products": K.kpi_top_products(fact, sums=sums),
        "kpi_by_dow": K.kpi_by_dow(fact),
        "kpi_by_hour": K.kpi_by_hour(fact),
        "reorder_by_department": R.reorder_by_department(fact),
        "reorder_top_products": R.reorder_top_products(fact, sums=sums),
        "customer_segment_summary": C.customer_segment_summary(model.dim_customer),
        "assortment_long_tail": A.assortment_long_tail(fact),
        "assortment_cross_selling": A.assortment_cross_selling(fact),
    }


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one exported CSV back with the schema of the result it came from. A quoted empty value
    is an empty text, a bare one is NULL."""
    return (spark.read.schema(schema)
            .csv(path, header=True, escape='"', quote='"', multiLine=True, nullValue="\u0000",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def write_export(df: DataFrame, path: str) -> None:
    """Write a result as headed CSV that keeps blanks at the edges of texts."""
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def csv_export_bundle(model: Model, target: str) -> DataFrame:
    """Write each reporting result as headed, comma-separated CSV under ``target/<name>`` and
    return ``name, rows`` counted from the files written.

    Report-sized results are written as a single file; the customer dimension, which grows with
    the data, is written by many tasks in parallel (a folder of part files).
    """
    spark = model.staging.orders.sparkSession
    root = target.rstrip("/")
    counts = []
    for name, df in export_tables(model).items():
        out = df if name in _LARGE_EXPORTS else df.coalesce(1)
        path = f"{root}/{name}"
        write_export(out, path)
        back = read_export(spark, path, df.schema)
        counts.append(back.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


@dataclass
class BuildResult:
    """Outcome of a gated build: the check report, whether every check passed, and the export
    row counts (``None`` when the build stopped before exporting)."""

    report: DataFrame
    passed: bool
    exports: DataFrame | None


def gated_build(model: Model, model_dir: str, export_dir: str | None) -> BuildResult:
    """Store the six input tables and the model built from them, run the nine checks on what is
    stored and export only if all of them pass.

    Checks, model and exports so see the same inputs, and the fact is built once. On any violation
    nothing is written under ``export_dir``.
    """
    inputs = {name: _write_parquet(df, f"{model_dir.rstrip('/')}/{name}")
              for name, df in model.staging.as_dict().items()}
    model = Model(staging_from_dict(inputs))
    model = stored_model(model, model_dir)
    spark = model.fact.sparkSession
    report = Q.quality_checks(model)
    rows = report.collect()  # nine rows: the gate needs the numbers on the driver
    report = spark.createDataFrame(rows, "check string, violations bigint")
    passed = all(r["violations"] == 0 for r in rows)
    exports = None
    if passed and export_dir is not None:
        exports = csv_export_bundle(model, export_dir)
    return BuildResult(report, passed, exports)


class _StoredModel(Model):
    """A model whose fact and dimensions are the stored tables."""

    def __init__(self, model: Model, stored: dict[str, DataFrame]):
        super().__init__(model.staging)
        self.__dict__.update({
            "dim_product": stored["dim_product"],
            "dim_time": stored["dim_time"],
            "fact": stored["fact_order_lines"],
            "dim_customer": stored["dim_customer"],
        })

    @cached_property
    def named_fact(self) -> DataFrame:
        """The stored fact with each line's ``name_group``."""
        keys = ["product_id", *PRODUCT_KEYS]
        groups = with_name_groups(self.dim_product).select(*keys, "name_group").distinct()
        return join_on_keys(self.fact, F.broadcast(groups), keys) if self.small_catalogue else self.fact

    @cached_property
    def names(self) -> DataFrame | None:
        """As in any model; without name groups (a large catalogue) reports group by the names themselves."""
        return Model.names.func(self) if self.small_catalogue else None


def stored_model(model: Model, target: str) -> Model:
    """The model stored below ``target``, for jobs that read it many times."""
    return _StoredModel(model, materialize_model(model, target))


VIEW_NAMES = (
    "v_kpi_global", "v_dept_performance", "v_top_products", "v_time_patterns",
    "v_customer_segments", "v_segment_summary", "v_cross_selling", "v_retention",
)


def publish_reporting_views(model: Model) -> DataFrame:
    """Register the eight reporting views for SQL clients and return ``view_name, n_rows``.

    The segment summary view reads the per-customer segment view by name.
    """
    spark = model.staging.orders.sparkSession
    fact = model.fact
    K.kpi_global(fact).createOrReplaceTempView("v_kpi_global")
    K.kpi_by_department(fact).drop("items_per_product").createOrReplaceTempView("v_dept_performance")
    K.kpi_top_products(model.named_fact, 50, model.names).createOrReplaceTempView("v_top_products")
    K.kpi_by_hour(fact).drop("items").createOrReplaceTempView("v_time_patterns")
    C.customer_segments_rfm_proxy(model.dim_customer).createOrReplaceTempView("v_customer_segments")
    plain = F.create_map(*[x for a, p in zip(C.SEGMENT_LABELS, C.SEGMENT_LABELS_PLAIN)
                           for x in (F.lit(a), F.lit(p))])
    segments = spark.table("v_customer_segments").withColumn("segment", plain[F.col("segment")])
    C.summarize_segments(segments, with_departments=False).createOrReplaceTempView("v_segment_summary")
    A.cross_selling_pair_share(fact).createOrReplaceTempView("v_cross_selling")
    C.customer_cohort_retention(model.staging.orders).createOrReplaceTempView("v_retention")
    parts = [spark.table(v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("n_rows"))
             for v in VIEW_NAMES]
    return reduce(DataFrame.unionByName, parts)


def cloud_model_build(spark: SparkSession, raw_target: str, model_target: str) -> DataFrame:
    """Build and store the four analytics tables from the raw tables loaded by
    :func:`cartlens.sources.csv_files.cloud_stage_load`; return ``tbl, n`` sorted by name."""
    from cartlens.sources.csv_files import raw_tables
    model = Model(staging_from_dict(raw_tables(spark, raw_target)))
    stored = materialize_model(model, model_target)
    return row_counts({name.upper(): df for name, df in stored.items()})
