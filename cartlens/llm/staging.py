"""Intermediate results kept in the shared folder, and small helpers for Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.session import checkpoint_root


def new_folder(spark, label: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cartlens-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], text_column: int,
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``max_bytes``, so that a task's
    memory does not follow the batch size. A single longer text stays whole."""
    for batch in batches:
        rows = batch.num_rows
        size = batch.column(text_column).nbytes
        step = max(1, rows if size <= max_bytes else int(rows * max_bytes / size))
        for at in range(0, rows, step):
            yield batch.slice(at, step)
