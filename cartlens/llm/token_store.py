"""Token ids in a compact columnar store: byte or bit planes, compressed one by one.

Layout. Documents are sorted by id and dealt over shards by range. A row of the store is a chunk
of whole documents: ``shard``, ``chunk`` (its place in the shard), ``doc_ids`` and ``lengths``
(the chunk's index), and ``planes``. The chunk's ids are little-endian unsigned 32-bit integers,
cut into blocks of a fixed number of ids (the last may be shorter). Each block is transposed, so
that the first bytes (or bits) of all its ids come first, then the second ones; every plane is
compressed with zstandard alone. High planes are nearly constant and all but vanish. Each chunk
can be decoded by itself, so readers split the store freely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.staging import slices
from cartlens.llm.tokens import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
SCHEMA = ("shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "planes array<binary>")


def to_planes(ids: np.ndarray, unit: str = "byte", block: int = BLOCK_IDS) -> list[bytes]:
    """Compressed planes of all blocks, block by block: 4 byte planes or 32 bit planes each."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=1).compress
    out = []
    for at in range(0, len(ids), block):
        grid = ids[at:at + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if unit == "bit":
            grid = np.unpackbits(grid, axis=1, bitorder="little")
            out += [squeeze(np.packbits(plane, bitorder="little").tobytes()) for plane in grid.T]
        else:
            out += [squeeze(plane.tobytes()) for plane in grid.T]
    return out


def from_planes(planes: list[bytes], n_ids: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``to_planes`` was given; the number of planes per block tells their unit."""
    import zstandard

    if not n_ids:
        return np.zeros(0, "<u4")
    expand = zstandard.ZstdDecompressor().decompress
    blocks = -(-n_ids // block)
    per_block = len(planes) // blocks
    out = []
    for k in range(blocks):
        n = min(block, n_ids - k * block)
        raw = [np.frombuffer(expand(p), np.uint8) for p in planes[k * per_block:(k + 1) * per_block]]
        if per_block == 32:
            bits = np.stack([np.unpackbits(p, count=n, bitorder="little") for p in raw], axis=1)
            grid = np.packbits(bits, axis=1, bitorder="little")
        else:
            grid = np.stack(raw, axis=1)
        out.append(np.ascontiguousarray(grid).view("<u4").ravel())
    return np.concatenate(out)


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      unit: str = "byte") -> None:
    """Encode ``documents`` (doc_id, text; other columns are ignored), append ``end_id`` to each,
    and write the store to ``path`` in ascending doc_id order.

    Null and empty texts hold only the end id. Repeated doc_ids stay separate documents, ordered
    by text. An empty table gives an empty store.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        held = 0
        encode_text, forget = encoder(tokenizer).encode, encoder(tokenizer).forget

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()),
                pa.array([len(ids)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                pa.array([to_planes(ids, unit)], pa.list_(pa.binary()))],
                names=["shard", "chunk", "n_ids", "doc_ids", "lengths", "planes"])

        for part in slices(batches, 1):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encode_text(text)
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= CHUNK_IDS:
                    yield row()
                    doc_ids, parts, held, chunk = [], [], 0, chunk + 1
        if parts:
            yield row()
        forget()

    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (binary, little-endian unsigned 32-bit)."""
    chunks = spark.read.schema(SCHEMA).parquet(path)
    # One number per shard, then per chunk of a shard: the only global order is over the shards.
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start")))
    starts = (chunks.select("shard", "chunk", "n_ids")
              .withColumn("before", F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk"))
                          - F.col("n_ids"))
              .join(shards, "shard")
              .select("shard", "chunk", (F.col("before") + F.col("shard_start")).alias("chunk_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()),
                    pa.array([row["chunk"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    names=["shard", "chunk", "doc_id", "in_chunk", "n_tokens", "ids"])

    documents = chunks.mapInArrow(
        decode, "shard int, chunk int, doc_id long, in_chunk long, n_tokens long, ids binary")
    return (documents.join(starts, ["shard", "chunk"])
            .select("doc_id", (F.col("chunk_start") + F.col("in_chunk")).alias("start"), "n_tokens", "ids"))
