"""Loading delivered CSV files: drop folders holding orders.csv, order_products__prior.csv,
order_products__train.csv, products.csv, aisles.csv and departments.csv (plain or gzip).

Three loaders share one layout (``<root>/<drop>/<file>``):

* :func:`csv_typed_scan` reads with declared types and fails on the first unparsable value;
* :func:`csv_tolerant_load` keeps the lines that parse and sets the others aside as rejects;
* :func:`cloud_stage_load` also applies the load contract (required columns, maximum lengths).

The tolerant loaders read the files as numbered text lines, split each line into text fields
with the CSV parser (quotes, doubled quotes, field counts), then type each value with explicit
rules: an empty field or ``NULL`` is NULL, integers are an optional sign and digits, and a
non-NULL value that does not convert rejects the line. Rejects keep file, line number, reason
and raw text. Everything is a column expression, so parsing runs inside the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.contract import failed_rule
from cartlens.sources.files import matching_paths
from cartlens.sources.published import current, new_set, publish, stored_table
from cartlens.sources.schemas import STAGING_FILES

CORRUPT = "_corrupt_line"


def delivered_files(spark: SparkSession, root: str, base: str) -> list[str]:
    """The ``base`` files (``orders.csv`` or ``orders.csv.gz``) of every drop under ``root``."""
    r = root.rstrip("/")
    return matching_paths(spark, f"{r}/*/{base}") + matching_paths(spark, f"{r}/*/{base}.gz")


def delivery_file_name(path: Column) -> Column:
    """``drop/file.csv`` from a full file path, without a compression suffix."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]+/[^/]+)$", 1), r"\.gz$", "")


# Typed scan ---------------------------------------------------------------------------------

def read_typed(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Rows of headed CSV files with declared types; an empty field is NULL. Any unparsable value or
    wrong field count fails the job that reads the column."""
    if not files:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).csv(files, header=True, escape='"', mode="FAILFAST")
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def require_orders(spark: SparkSession, root: str) -> None:
    """Fail before any file is read when no drop holds an orders.csv."""
    if not delivered_files(spark, root, "orders.csv"):
        raise FileNotFoundError(f"no orders.csv in any drop under {root}")


def csv_typed_scan(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read the six files of every drop with declared types into six staging tables under ``target``
    and return ``tbl, n``.

    Fails before reading when no orders.csv exists, and fails on any unparsable value or wrong field
    count. The six tables replace the earlier ones together, after all of them are written: a load
    that fails, even on its last file, leaves the old set whole (:func:`staging_tables` reads it)."""
    require_orders(spark, root)
    folder = new_set(target)
    parts = []
    for table, (base, schema) in STAGING_FILES.items():
        stored = stored_table(read_typed(spark, delivered_files(spark, root, base), schema), f"{folder}/{table}")
        parts.append(stored.agg(F.lit(table).alias("tbl"), F.count(F.lit(1)).alias("n")))
    publish(spark, target, folder)
    return reduce(DataFrame.unionByName, parts)


def staging_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The six staging tables of the last typed scan that succeeded."""
    found = current(spark, target)
    if found is None:
        raise FileNotFoundError(f"no staging tables under {target}")
    return {table: spark.read.schema(schema).parquet(f"{found[0]}/{table}")
            for table, (_, schema) in STAGING_FILES.items()}


# Tolerant parsing ---------------------------------------------------------------------------

def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return raw
    return raw.try_cast(dtype)


def read_delivery_lines(spark: SparkSession, files) -> DataFrame:
    """Every line of the delivered files as ``file_name, line_no, line``, line numbers from 1.

    Lines are read as text (a trailing carriage return is dropped). A file may be split into
    several blocks read by different tasks; within a task a block's lines arrive in order, so a
    line's number is its position in its block plus the number of lines in the file's earlier
    blocks. Block line counts form a small table (one row per block), broadcast back.
    """
    text = spark.read.text(files).select(
        F.col("value").alias("line"),
        delivery_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return number_lines(text)


def number_lines(text: DataFrame) -> DataFrame:
    """Add ``line_no`` to rows of (``file_name``, ``block``, ``pos``, ``line``) text."""
    blocks = text.groupBy("file_name", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", "first_pos",
                           F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return text.join(F.broadcast(blocks), ["file_name", "block"]).select(
        "file_name",
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header (line 1), blank lines left out."""
    return lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))


def split_fields(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Split each line into text fields (comma separated, ``"`` quotes with ``""`` inside);
    ``_corrupt_line`` holds the line when its field count differs from the header's."""
    parsed = F.from_csv(F.col("line"), _text_schema(schema).simpleString(),
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "escape": '"'})
    return lines.select("file_name", "line_no", "line", parsed.alias("f")).select(
        "file_name", "line_no", "line", "f.*")


def parse_delivery(text: DataFrame, schema: T.StructType, contract: bool = False) -> DataFrame:
    """Type the text fields. Adds ``reject_reason`` (NULL for loaded lines): ``field_count``,
    ``type:<col>`` or, with ``contract``, the first broken load-contract rule."""
    nulled = {f.name: F.when(~F.col(f.name).isin("", "NULL"), F.col(f.name)) for f in schema.fields}
    typed = {f.name: _typed(nulled[f.name], f.dataType) for f in schema.fields}
    reason = F.when(F.col(CORRUPT).isNotNull(), "field_count")
    for f in schema.fields:
        reason = reason.when(nulled[f.name].isNotNull() & typed[f.name].isNull(), f"type:{f.name}")
    out = text.select(
        "file_name", "line_no",
        *[typed[f.name].alias(f.name) for f in schema.fields],
        F.col("line").alias("raw_line"),
        reason.alias("reject_reason"),
    )
    if contract:
        rule = failed_rule(out.select(*[f.name for f in schema.fields]))
        out = out.withColumn("reject_reason", F.coalesce(F.col("reject_reason"), rule))
    return out


def _load(spark: SparkSession, root: str, target: str, contract: bool) -> dict[str, DataFrame]:
    """Parse every delivered file and write, per staging table, the loaded rows and the rejects
    in one pass (split into ``loaded`` / ``rejected`` folders). Returns the stored tables."""
    out = target.rstrip("/")
    stored = {}
    for table, (base, schema) in STAGING_FILES.items():
        files = delivered_files(spark, root, base)
        if not files:
            # An earlier load's rows must not survive in a table that this delivery leaves out.
            stored[table] = empty_table(spark, f"{out}/{table}", schema, "overwrite")
            continue
        fields = split_fields(data_lines(read_delivery_lines(spark, files)), schema)
        parsed = parse_delivery(fields, schema, contract)
        parsed = parsed.withColumn(
            "outcome", F.when(F.col("reject_reason").isNull(), "loaded").otherwise("rejected"))
        parsed.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/{table}")
        stored[table] = spark.read.schema(parsed.schema).parquet(f"{out}/{table}")
    return stored


def empty_table(spark: SparkSession, path: str, schema: T.StructType, mode: str) -> DataFrame:
    """A stored staging table without rows."""
    spark.createDataFrame([], stored_schema(schema)).write.mode(mode).partitionBy("outcome").parquet(path)
    return spark.read.schema(stored_schema(schema)).parquet(path)


def loaded_table(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """The loaded rows of a stored staging table, with the declared columns only."""
    return stored.where(F.col("outcome") == "loaded").select(*[f.name for f in schema.fields])


def per_file_counts(stored: dict[str, DataFrame], files: DataFrame | None = None) -> DataFrame:
    """Loaded and rejected lines per file; with ``files`` (one ``file_name`` per delivered file)
    a file without any data line is reported with zeros."""
    parts = [df.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"))
        for df in stored.values()]
    counts = reduce(DataFrame.unionByName, parts)
    if files is not None:
        counts = files.join(counts, "file_name", "left").select(
            "file_name",
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"))
    return counts.orderBy("file_name")


def delivered_file_names(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file under ``root``, named ``drop/file.csv`` (a listing: one row
    per file, not per line)."""
    paths = [p for _, (base, _) in STAGING_FILES.items() for p in delivered_files(spark, root, base)]
    names = sorted({"/".join(p.rstrip("/").split("/")[-2:]).removesuffix(".gz") for p in paths})
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def csv_tolerant_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load every delivered file, skipping lines that do not parse (kept as rejects with file,
    line number, reason and raw text); return ``file_name, rows_loaded, rows_rejected`` for
    every delivered file."""
    stored = _load(spark, root, target, contract=False)
    return per_file_counts(stored, delivered_file_names(spark, root))


def cloud_stage_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load gzip or plain deliveries into typed raw tables with the load contract applied;
    same-named files of all drops go to one table. Returns ``tbl, n`` (rows loaded)."""
    stored = _load(spark, root, target, contract=True)
    parts = [df.agg(F.lit(table.upper()).alias("tbl"),
                    F.count_if(F.col("outcome") == "loaded").alias("n"))
             for table, df in stored.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("tbl")


def raw_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The loaded rows of the six raw tables written by :func:`cloud_stage_load`."""
    out = target.rstrip("/")
    return {table: loaded_table(spark.read.schema(stored_schema(schema)).parquet(f"{out}/{table}"), schema)
            for table, (_, schema) in STAGING_FILES.items()}


def stored_schema(schema: T.StructType) -> T.StructType:
    """Schema of a stored staging table: the declared columns plus load bookkeeping."""
    return T.StructType([T.StructField("file_name", T.StringType()),
                         T.StructField("line_no", T.LongType()), *schema.fields,
                         T.StructField("raw_line", T.StringType()),
                         T.StructField("reject_reason", T.StringType()),
                         T.StructField("outcome", T.StringType())])
