"""Restartable ingestion and continuously updated reports with Structured Streaming.

Each job keeps its progress (files seen, offsets, state) in a checkpoint folder and writes
through exactly-once sinks: the Parquet file sink commits a micro-batch's files atomically in
its own log, and ``foreachBatch`` writers write a whole result per batch id. Stopping a job
at any point and starting it again with the same folders resumes without losing or repeating
rows. ``trigger(availableNow=True)`` processes whatever has arrived and stops; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.keys import join_on_keys
from cartlens.operators.model import catalogue_is_small, dim_product, fact_order_lines, order_lines_union
from cartlens.sources import schemas as S
from cartlens.sources.csv_files import (delivery_file_name, data_lines, number_lines, parse_delivery,
                                       split_fields, stored_schema, empty_table)
from cartlens.sources.files import matching_paths


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# Incremental copy of delivered files ----------------------------------------------------------

def _copy_batch(target: str, ledger: str, schema: T.StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.withColumn("pos", F.monotonically_increasing_id()))
        # The files of this batch, recorded after their lines (a replayed batch rewrites both).
        files = numbered.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        parsed = parse_delivery(split_fields(data_lines(numbered), schema), schema, contract=True)
        parsed = parsed.withColumn(
            "outcome", F.when(F.col("reject_reason").isNull(), "loaded").otherwise("rejected"))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name", "outcome").parquet(target))
        (files.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(ledger))
    return write


#: Spark skips files this much older than the newest it has seen. Deliveries may be back-dated, so
#: no real file may ever be that old.
NO_AGE_LIMIT = "36500d"


def stage_copy_incremental(spark: SparkSession, root: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every delivered file not loaded before into the raw tables under ``target``.

    The file stream source records each file it has handed out in the checkpoint, so reruns and
    restarts only see new files, and a micro-batch always holds whole files. Each batch numbers
    its lines, applies the cloud load rules (types, required columns, lengths) and replaces the
    folders of exactly the files it holds (dynamic partition overwrite), so a batch replayed
    after a stop rewrites the same files instead of adding them twice; it then records its
    files in a ledger table (``_loaded_files``) the same way. Returns
    ``file_name, rows_loaded, rows_rejected`` over every file loaded so far.
    """
    out, ck = target.rstrip("/"), checkpoint.rstrip("/")
    for table, (base, schema) in S.STAGING_FILES.items():
        empty_table(spark, f"{out}/{table}", schema, "ignore")
        reader = (spark.readStream.option("pathGlobFilter", f"{base}*")
                  .option("maxFileAge", NO_AGE_LIMIT))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        text = reader.text(f"{root.rstrip('/')}/*/").select(
            F.col("value").alias("line"),
            delivery_file_name(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"))
        _run(text.writeStream.foreachBatch(_copy_batch(f"{out}/{table}", f"{out}/_loaded_files", schema))
             .option("checkpointLocation", f"{ck}/{table}"))
    return loaded_file_counts(spark, target)


_LEDGER = T.StructType([T.StructField("lines", T.LongType()), T.StructField("batch_id", T.LongType()),
                       T.StructField("file_name", T.StringType())])


def loaded_file_counts(spark: SparkSession, target: str) -> DataFrame:
    """Per loaded file (from the ledger of loaded files): accepted and rejected lines, read
    from the committed raw tables; a file without data lines shows zeros."""
    out = target.rstrip("/")
    files = spark.read.schema(_LEDGER).parquet(f"{out}/_loaded_files").select("file_name").distinct()
    parts = []
    for table, (_, schema) in S.STAGING_FILES.items():
        stored = spark.read.schema(stored_schema(schema)).parquet(f"{out}/{table}")
        parts.append(stored.groupBy("file_name").agg(
            F.count_if(F.col("outcome") == "loaded").alias("rows_loaded"),
            F.count_if(F.col("outcome") == "rejected").alias("rows_rejected")))
    counts = reduce(DataFrame.unionByName, parts)
    return files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
    ).orderBy("file_name")


# Order ingestion with deduplication -------------------------------------------------------------

def stream_order_ingest_dedup(orders_stream: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True):
    """Ingest orders into a table keyed by ``order_id``, dropping repeated deliveries.

    ``dropDuplicates`` keeps every order id seen in the state store (spread over the state
    partitions by id) and emits only the first row for each id, whole; the file sink appends it
    once. Use the RocksDB state store provider for large id sets.
    """
    first = orders_stream.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    return _run(first.writeStream.format("parquet")
                .option("checkpointLocation", checkpoint).option("path", target), available_now)


# Department KPIs over arriving lines -------------------------------------------------------------

def _replace_result(path: str):
    """Write each batch's whole result to a folder of its own, so that the last good one stays readable."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _done_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches whose write below ``path`` is complete."""
    done = matching_paths(spark, f"{path.rstrip('/')}/batch=*/_SUCCESS")
    return [int(p.rsplit("/", 2)[1].rsplit("=", 1)[1]) for p in done]


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The result of the last batch whose write is complete. Older ones may be deleted at any time."""
    done = _done_batches(spark, path)
    if not done:
        raise FileNotFoundError(f"no batch has been written to {path} yet")
    return spark.read.parquet(f"{path.rstrip('/')}/batch={max(done)}")


def _add_to_department_kpis(orders: DataFrame, products_dim: DataFrame, small_catalogue: bool, path: str):
    """Join a batch of lines to its orders and products, store which departments its orders bought from,
    and add the batch to the result of the batches before it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        baskets = (fact_order_lines(batch, orders, products_dim, small_catalogue).groupBy("department", "order_id")
                   .agg(F.count(F.lit(1)).alias("items_sold"), F.count_if(F.col("reordered") == 1).alias("reordered_lines")))
        # A batch replayed after a stop sees only what came before it.
        earlier = [f"{path}/baskets/batch={n}" for n in _done_batches(spark, f"{path}/baskets") if n < batch_id]
        if earlier:
            known = (spark.read.parquet(*earlier).where("new").select("department", "order_id").withColumn("known", F.lit(True)))
            baskets = join_on_keys(baskets, known, ["order_id", "department"], "left").withColumn("new", F.col("known").isNull()).drop("known")
        else:
            baskets = baskets.withColumn("new", F.lit(True))
        baskets.write.mode("overwrite").parquet(f"{path}/baskets/batch={batch_id}")
        counts = spark.read.schema(baskets.schema).parquet(f"{path}/baskets/batch={batch_id}").groupBy("department").agg(
            F.sum("items_sold").alias("items_sold"), F.count_if("new").alias("orders"),
            F.sum("reordered_lines").alias("reordered_lines"))
        before = [n for n in _done_batches(spark, f"{path}/kpis") if n < batch_id]
        if before:
            counts = (counts.unionByName(spark.read.parquet(f"{path}/kpis/batch={max(before)}")).groupBy("department")
                      .agg(*[F.sum(c).alias(c) for c in ("items_sold", "orders", "reordered_lines")]))
        _replace_result(f"{path}/kpis")(counts.coalesce(1), batch_id)
    return write


def stream_department_kpis(prior_stream: DataFrame, train_stream: DataFrame, orders: DataFrame,
                           products: DataFrame, aisles: DataFrame, departments: DataFrame,
                           target: str, checkpoint: str, available_now: bool = True):
    """Keep per-department ``items_sold``, ``orders`` and ``reordered_lines`` up to date.

    Every batch of lines is read and joined once. It adds its sums to the small result table, a complete
    one per batch. So that an order whose lines come in several batches counts once, the (department, order)
    pairs seen are kept as Parquet files in ``target``, not in the memory of the tasks. Those files are part of the
    progress: keep them with ``checkpoint``. Returns the running query (already finished with ``available_now``).
    """
    lines = order_lines_union(prior_stream, train_stream)
    add = _add_to_department_kpis(orders, dim_product(products, aisles, departments), catalogue_is_small(products),
                                  target.rstrip("/"))
    return _run(lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now)


def department_kpis_result(spark: SparkSession, target: str) -> DataFrame:
    """The current per-department result of :func:`stream_department_kpis`."""
    return latest_result(spark, f"{target.rstrip('/')}/kpis").select("department", "items_sold", "orders", "reordered_lines")


# Hourly run statistics ------------------------------------------------------------------------------

def hourly_run_stats_stream(run_stream: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True):
    """Per whole UTC hour of ``start_time``: runs, successful runs and summed credits.

    Late rows count in their own hour however late they arrive, so no watermark drops them;
    the state holds one row per hour (a few thousand per year) and every batch writes the complete
    result table anew (see :func:`latest_result`).
    """
    hourly = run_stream.groupBy(F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("successful_runs"),
        F.sum("credits").alias("credits"),
    ).select(F.col("w.start").alias("window_start"), "runs", "successful_runs", "credits")
    return _run(hourly.writeStream.outputMode("complete").foreachBatch(_replace_result(target))
                .option("checkpointLocation", checkpoint), available_now)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A delivered Parquet table read as a stream of arriving files: ``<data_dir>/<name>*.parquet``,
    each a file or a folder of part files, however old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


__all__ = [
    "stage_copy_incremental", "loaded_file_counts", "stream_order_ingest_dedup",
    "stream_department_kpis", "department_kpis_result", "hourly_run_stats_stream",
    "latest_result", "table_stream",
]
