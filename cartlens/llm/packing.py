"""Pack documents into training sequences of a fixed length with as little padding as possible.

Best-two-fit: a sequence is filled greedily with the longest document that still fits. If a gap
remains, its smallest document is taken out again and replaced by the two unpacked documents that
fill the widened gap most tightly, when they fill more of it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import slices, stored
from cartlens.llm.tokens import encoder

#: Pieces packed together in one task. More would hardly save padding: a task leaves about one
#: sequence partly filled.
GROUP_PIECES = 250_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece. Lengths must lie in 1..capacity."""
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    waiting = {int(s): list(part) for s, part in zip(sizes, np.split(order, first[1:]))}
    open_sizes = [int(s) for s in sizes]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> int:
        item = waiting[size].pop()
        if not waiting[size]:
            open_sizes.remove(size)
        return item

    def put_back(size: int, item: int) -> None:
        if not waiting[size]:
            open_sizes.insert(bisect_right(open_sizes, size), size)
        waiting[size].append(item)

    def tightest_pair(room: int, beat: int) -> tuple[int, int] | None:
        """Two waiting sizes with the largest sum up to ``room``, if over ``beat``."""
        known = np.array(open_sizes)
        at = np.searchsorted(known, room - known, side="right") - 1
        other = np.where(at >= 0, known[at], 0)
        alone = (other == known) & np.array([len(waiting[s]) < 2 for s in open_sizes])
        other = np.where(alone, np.where(at > 0, known[np.maximum(at - 1, 0)], 0), other)
        total = np.where(other > 0, known + other, 0)
        best = int(total.argmax())
        return (int(known[best]), int(other[best])) if total[best] > beat else None

    count = 0
    while open_sizes:
        gap, inside = capacity, []
        while gap and (k := bisect_right(open_sizes, gap)):
            size = open_sizes[k - 1]
            inside.append((size, take(size)))
            gap -= size
        if gap and open_sizes:
            size, item = inside[-1]
            if pair := tightest_pair(gap + size, size):
                inside.pop()
                inside += [(s, take(s)) for s in pair]
                put_back(size, item)
        at = 0
        for size, item in inside:
            sequence[item], offset[item] = count, at
            at += size
        count += 1
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode documents (doc_id, text), end each with ``end_id`` and cut those over ``capacity``:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``. Only the first piece of a cut
    document may be shorter than ``capacity``. Null text counts as empty."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, forget = encoder(tokenizer).encode, encoder(tokenizer).forget
        for part in slices(batches, 1):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encode_text(text) + end
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(ends):
                    start = 0 if piece == 0 else stop - capacity
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start * 4:stop * 4])))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
        forget()

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1..capacity.

    Pieces are dealt evenly over as many groups as keep each near ``GROUP_PIECES`` rows, and
    every group is packed in one task. Sequence ids are unique but not gapless.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=(int(key[0]) << 40) + sequence, offset=offset)

    grouped = pieces.withColumn("packing_group", F.monotonically_increasing_id() % groups)
    return grouped.groupBy("packing_group").applyInPandas(place, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece. Repeated rows are packed as
    often as they occur; an empty table gives no rows."""
    return pack(token_pieces(documents, tokenizer, capacity, end_id), capacity)
