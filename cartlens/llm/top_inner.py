"""Exact top-k search by integer inner product, with bounds from segment statistics.

A vector is cut into equal segments, and each keeps its mean and its deviation (the root of its sum
of squares around the mean). By Cauchy and Schwarz, a segment of n components adds at most
``n * mean * mean + deviation * deviation`` to the inner product of two vectors; equally, this bounds their
distance from below. More segments give a tighter bound. A search starts with one segment, keeps
the candidates whose bound reaches the k-th best score known, refines the segments for those, and
computes exact products for what is left.

The queries stand in blocks, the candidates in chunks; every chunk meets every block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.staging import stored

CHUNK_ROWS = 4096
SCALE = 256
#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose plain inner product is the bound at this resolution."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    sizes = np.diff(edges)
    means = np.add.reduceat(x, edges[:-1], axis=1) / sizes
    spread = x - np.repeat(means, sizes, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(np.add.reduceat(spread ** 2, edges[:-1], axis=1))])


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
           k: int) -> list[tuple[int, int, int]]:
    """(query id, row id, score) of each query's k best rows, itself excluded; ties to the smaller
    row id."""
    if not len(rows) or not rows.shape[1]:
        return [(int(q), int(i), 0) for q in query_ids for i in np.sort(row_ids[row_ids != q])[:k]]
    levels = [(statistics(queries, n), statistics(rows, n)) for n in LEVELS]
    coarse = levels[0][0] @ levels[0][1].T
    out = []
    for at, (query, own) in enumerate(zip(queries, query_ids)):
        bound = coarse[at]
        slack = 1e-9 * (1 + np.abs(bound).max())
        others = np.flatnonzero(row_ids != own)
        if len(others) > k:
            # Exact scores of the rows that look best give the score to beat.
            first = others[np.argpartition(-bound[others], k - 1)[:4 * k]] if len(others) > 4 * k else others
            beat = np.partition(rows[first] @ query, len(first) - k)[len(first) - k]
            others = others[bound[others] + slack >= beat]
            for of_queries, of_rows in levels[1:]:
                others = others[of_rows[others] @ of_queries[at] + slack >= beat]
        scores = rows[others] @ query
        best = np.lexsort((row_ids[others], -scores))[:k]
        out += [(int(own), int(row_ids[others[b]]), int(scores[b])) for b in best]
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all ``vectors`` but its own row:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Both inputs have ``vec_id`` and
    ``embedding``; other columns are ignored.

    Components are turned into ``floor(256 * x)`` first. Vectors that are null, or hold a null or
    non-finite component, take no part, and only vectors of equal length are compared. Ties go to
    the smaller vec_id; a repeated row can be found as often as it occurs, and a repeated query is
    answered once. Empty inputs give no rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        wide = F.transform("embedding", lambda x: x.cast("double"))
        good = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col("embedding").isNotNull() & good).select(
            F.col("vec_id").cast("long"), F.transform(wide, lambda x: F.floor(x * SCALE).cast("double")).alias("v"))

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one length, packed into one row each ``CHUNK_ROWS``."""
        task, count = TaskContext.get().partitionId(), 0
        held: dict[int, tuple[list, list]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, parts = held.pop(width)
            return pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + count], pa.int64()), pa.array([width], pa.int32()),
                 pa.array([np.array(ids, "<i8").tobytes()]), pa.array([np.concatenate(parts).astype("<f8").tobytes()])],
                names=["chunk", "width", "ids", "data"])

        for batch in batches:
            for vec_id, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, parts = held.setdefault(len(v.values), ([], []))
                ids.append(vec_id)
                parts.append(v.values.to_numpy(zero_copy_only=False))
                if len(ids) == CHUNK_ROWS:
                    yield row(len(v.values))
                    count += 1
        for width in [*held]:
            yield row(width)
            count += 1

    def unpack(ids: bytes, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids, "<i8")
        return ids, np.frombuffer(data, "<f8").reshape(len(ids), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = batch.slice(i, 1).to_pylist()[0]
                query_ids, asked = unpack(x["q_ids"], x["q_data"], x["width"])
                row_ids, rows = unpack(x["ids"], x["data"], x["width"])
                found = search(asked, query_ids, rows, row_ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (list(zip(*found)) or [()] * 3)],
                    names=["query_id", "vec_id", "score"])

    kind = "chunk long, width int, ids binary, data binary"
    chunks = stored(clean(vectors).where("vec_id is not null").mapInArrow(chunked, kind), "vector-chunks")
    asked = clean(queries).where("vec_id is not null").dropDuplicates(["vec_id"])
    blocks = stored(asked.mapInArrow(chunked, kind), "query-blocks").select(
        F.col("chunk").alias("block"), "width", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    # A row here stands for thousands of vectors: every chunk meets every block of its width.
    met = blocks.join(chunks, "width").repartition("block", "chunk")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.select("width", "q_ids", "q_data", "ids", "data")
            .mapInArrow(compare, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
