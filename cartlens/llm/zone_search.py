"""Hard negatives from blocks of vectors that keep the range of every component.

Vectors are put in the order of a Hilbert curve through a few of their main directions, so that
neighbours in that order are neighbours in space, and are stored as Parquet blocks of one label.
Each block has a zone map: the smallest and largest value of every component. Interval arithmetic
turns it into bounds on the inner product of a vector with anything inside the block.

A search asks for the best rows whose score lies in a window. It first reads, for every window, the
block that promises most, which gives a score to beat. Then it reads the blocks whose bounds reach
into the window and up to that score, and no others. Both the positives of an anchor (best rows of
its own label, any score) and its hard negatives (best rows of other labels, a window below each
positive's score) are found this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.staging import stored

SCALE = 256
#: Rows of a candidate block, asking rows handled together, and zone maps compared with them at a time.
BLOCK_ROWS, ASKED, ZONES = 1024, 1024, 1024
#: Tasks that share the blocks to read for one group of asking rows.
READERS = 16
#: Main directions that the curve runs through, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Rows that the curve's directions are fitted to. They only set the order of rows.
SAMPLE = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid coordinates (0 to 2 ** bits - 1) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        # Undo the turns and reflections of each level, from the coarsest on.
        low = q - 1
        for k in range(dimensions):
            flip = (x[k] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[k] ^= swap
        q >>= 1
    for k in range(1, dimensions):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(dimensions):
            key = key << 1 | x[k] >> bit & 1
    return key


def zone_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with anything in each zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, "<f8").reshape(-1, width)


def ordered_vectors(vectors: DataFrame) -> DataFrame:
    """Usable rows of ``vectors`` (vec_id, embedding, label) as whole-number components ``v``, with
    their ``width`` and ``place`` on the curve."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(good).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.size("embedding").alias("width"),
        F.transform(wide, lambda x: F.floor(x * SCALE).cast("double")).alias("v"))
    fitted = {}
    for row in rows.orderBy(F.xxhash64("vec_id")).select("width", "v").limit(SAMPLE).collect():
        fitted.setdefault(row["width"], []).append(row["v"])
    axes = {}
    for width, sample in fitted.items():
        x = np.array(sample)
        turn = np.linalg.eigh((x - x.mean(0)).T @ (x - x.mean(0)))[1][:, ::-1][:, :CURVE_DIMENSIONS]
        axes[width] = turn, (x @ turn).min(0), np.maximum(np.ptp(x @ turn, axis=0), 1e-9)

    @F.pandas_udf("long")
    def place(v: pd.Series) -> pd.Series:
        widths = v.map(len).to_numpy()
        out = np.zeros(len(v), np.int64)
        for width in set(widths.tolist()) & set(axes):
            turn, low, span = axes[width]
            cells = (np.stack(v[widths == width]) @ turn - low) / span * (1 << CURVE_BITS)
            out[widths == width] = hilbert_keys(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
        return pd.Series(out)

    return stored(rows.withColumn("place", place("v")), "placed-vectors")


def vector_blocks(rows: DataFrame) -> DataFrame:
    """Parquet blocks of up to ``BLOCK_ROWS`` neighbours of one label and width, with zone maps."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, key, held = TaskContext.get().partitionId() << 32, None, []

        def block() -> pa.RecordBatch:
            data = np.stack([v for _, v in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (count, key[0], key[1], len(held), np.array([i for i, _ in held], "<i8").tobytes(),
                                         data.tobytes(), data.min(0).tobytes(), data.max(0).tobytes())],
                names=["block", "label", "width", "n", "ids", "data", "low", "high"])

        for batch in batches:
            for label, width, vec_id, v in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if held and (key != (label, width) or len(held) == BLOCK_ROWS):
                    yield block()
                    count, held = count + 1, []
                key = label, width
                held.append((vec_id, v.values.to_numpy(zero_copy_only=False).astype("<f8")))
        if held:
            yield block()

    order = ["label", "width", "place", "vec_id"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "width", "vec_id", "v").mapInArrow(
        pack, "block long, label string, width long, n long, ids binary, data binary, low binary, high binary"), "vector-blocks")


ASKING = ("group long, width long, n int, ids binary, labels array<string>, data binary, "
          "owner binary, ask binary, low binary, high binary")


def asking_groups(asks: DataFrame) -> DataFrame:
    """Up to ``ASKED`` neighbouring rows of ``asks`` (vec_id, label, width, place, v, windows) in one
    row each, with all their windows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = TaskContext.get().partitionId() << 32, []

        def row() -> pa.RecordBatch:
            windows = [(k, w["ask"], w["low"], w["high"]) for k, r in enumerate(held) for w in r["windows"]]
            owner, ask, low, high = (np.array(c, kind).tobytes() for c, kind in zip(zip(*windows), ("<i4", "<i4", "<f8", "<f8")))
            values = (group, held[0]["width"], len(held), np.array([r["vec_id"] for r in held], "<i8").tobytes(),
                      [r["label"] for r in held], np.array([r["v"] for r in held], "<f8").tobytes(), owner, ask, low, high)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, (
                pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.string()), *[pa.binary()] * 5))],
                names=[c.split()[0] for c in ASKING.split(", ")])

        for batch in batches:
            for r in batch.to_pylist():
                if held and (r["width"] != held[0]["width"] or len(held) == ASKED):
                    yield row()
                    group, held = group + 1, []
                held.append(r)
        if held:
            yield row()

    order = ["width", "place", "vec_id"]
    return stored(asks.where(F.size("windows") > 0).repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(pack, ASKING), "asking-groups")


def blocks_to_read(groups: DataFrame, zones: DataFrame, same_label: bool, first: bool) -> DataFrame:
    """``group`` and ``block`` for each block whose zone map reaches into a window of the group;
    with ``first`` only the most promising one of every window."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (x for k in range(batch.num_rows) for x in batch.slice(k, 1).to_pylist()):
                sides = [np.stack([np.frombuffer(z[side], "<f8") for z in r["zones"]]) for side in ("low", "high")]
                least, most = zone_bounds(matrix(r["data"], r["width"]), *sides)
                same = np.array(r["labels"])[:, None] == np.array([z["label"] for z in r["zones"]])
                owner, low, high = (np.frombuffer(r[c], k) for c, k in (("owner", "<i4"), ("low", "<f8"), ("high", "<f8")))
                reach = ((same == same_label)[owner] & (most[owner] >= low[:, None]) & (least[owner] <= high[:, None]))
                if first:
                    promise = np.where(reach, np.minimum(most[owner], high[:, None]), -np.inf).argmax(axis=1)
                    picked = np.unique(promise[reach.any(axis=1)])
                else:
                    picked = np.flatnonzero(reach.any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["group"]] * len(picked), pa.int64()), pa.array([r["zones"][k]["block"] for k in picked], pa.int64())],
                    names=["group", "block"])

    # A row on either side stands for about a thousand groups or blocks.
    return groups.join(zones, "width").select("group", "width", "labels", "data", "owner", "low", "high", "zones").repartition(
        F.xxhash64("group", F.col("zones")[0]["block"])).mapInArrow(choose, "group long, block long")


def read_blocks(groups: DataFrame, blocks: DataFrame, chosen: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of the ``chosen`` blocks for each window: ``vec_id``, ``ask``, ``found``,
    ``score`` and their ``rank``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task gets a group, then its blocks one by one, and keeps the best rows so far."""
        asked = None

        def result() -> Iterator[pa.RecordBatch]:
            if asked and len(asked["found"]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (asked["ids"][asked["owner"][asked["at"]]], asked["ask"][asked["at"]],
                                           asked["found"], asked["score"].astype(np.int64))],
                    names=["vec_id", "ask", "found", "score"])

        for batch in batches:
            for r in (x for k in range(batch.num_rows) for x in batch.slice(k, 1).to_pylist()):
                if r["ask"] is not None:
                    yield from result()
                    asked = {c: np.frombuffer(r[c], kind) for c, kind in (
                        ("ids", "<i8"), ("owner", "<i4"), ("ask", "<i4"), ("low", "<f8"), ("high", "<f8"))}
                    asked |= {"data": matrix(r["data"], r["width"]), "labels": np.array(r["labels"]),
                              "at": np.zeros(0, int), "found": np.zeros(0, np.int64), "score": np.zeros(0)}
                    continue
                ids, label = np.frombuffer(r["ids"], "<i8"), r["labels"][0]
                own = np.flatnonzero((asked["labels"] == label) == same_label)
                place = np.full(len(asked["ids"]), -1)
                place[own] = np.arange(len(own))
                scores = asked["data"][own] @ matrix(r["data"], r["width"]).T
                scores[asked["ids"][own][:, None] == ids] = np.nan
                windows = np.flatnonzero(place[asked["owner"]] >= 0)
                for some in np.array_split(windows, -(-len(windows) // 512) or 1):
                    near = scores[place[asked["owner"][some]]]
                    near = np.where((near >= asked["low"][some, None]) & (near <= asked["high"][some, None]), near, -np.inf)
                    if near.shape[1] > k:
                        near[near < np.partition(near, -k, axis=1)[:, -k, None]] = -np.inf
                    row, column = np.nonzero(near > -np.inf)
                    at = np.r_[asked["at"], some[row]]
                    found, score = np.r_[asked["found"], ids[column]], np.r_[asked["score"], near[row, column]]
                    keep = best_of(at, found, score, k)
                    asked |= {"at": at[keep], "found": found[keep], "score": score[keep]}
        yield from result()

    reader = lambda c: F.pmod(F.xxhash64(c), F.lit(READERS)).cast("int")
    nothing = {c: F.lit(None).cast("binary").alias(c) for c in ("owner", "ask", "low", "high")}
    columns = ["group", "reader", "block", "width", "ids", "labels", "data", *nothing]
    data = (chosen.join(blocks.drop(*nothing), "block").withColumn("reader", reader("block"))
            .withColumn("labels", F.array("label")).select(*columns[:7], *nothing.values()))
    needed = data.select("group", "reader").distinct()
    asks = groups.join(needed, "group").withColumn("block", F.lit(None).cast("long")).select(columns)
    rows = asks.union(data).repartition("group", "reader").sortWithinPartitions("group", "reader", F.asc_nulls_first("block"))
    best = Window.partitionBy("vec_id", "ask").orderBy(F.desc("score"), "found")
    return (rows.drop("group", "reader", "block").mapInArrow(search, "vec_id long, ask int, found long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def best_of(at: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each value of ``at``; ties to the smaller id."""
    order = np.lexsort((found, -score, at))
    starts = np.flatnonzero(np.r_[True, np.diff(at[order]) != 0]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def best_in_windows(asks: DataFrame, blocks: DataFrame, zones: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For every window (ask, low, high) of each row of ``asks``, the ``k`` rows of ``blocks`` with the
    highest inner products from low to high, of the same label or of others; never rows with the
    asking id. Ties go to the smaller id."""
    groups = asking_groups(asks)
    first = read_blocks(groups, blocks, stored(blocks_to_read(groups, zones, same_label, True), "first-blocks"), k, same_label)
    # What a window has found so far is the score to beat.
    beat = first.where(F.col("rank") == k).groupBy("vec_id").agg(F.map_from_entries(F.collect_list(F.struct("ask", "score"))).alias("beat"))
    raised = F.transform("windows", lambda w: F.struct(
        w["ask"].alias("ask"), F.greatest(w["low"], F.col("beat")[w["ask"]].cast("double")).alias("low"), w["high"].alias("high")))
    groups = asking_groups(asks.join(beat, "vec_id", "left").withColumn("windows", raised).select(asks.columns))
    return read_blocks(groups, blocks, stored(blocks_to_read(groups, zones, same_label, False), "blocks-to-read"), k, same_label)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Mine hard negatives for the vectors whose ids are in ``anchors`` (vec_id) from all ``vectors``
    (vec_id, embedding, label; other columns are ignored).

    Components count as ``floor(256 * x)``. An anchor's positives are its best other rows of the same
    label; for each of them come the best rows of other labels whose score is ``low_percent`` to
    ``high_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without id or label, and vectors that are null, empty or hold null or non-finite components,
    take no part; only vectors of equal length are compared. A repeated row can be found as often as
    it occurs; a repeated anchor is answered once. Empty tables give no rows.
    """
    rows = ordered_vectors(vectors)
    blocks = vector_blocks(rows)
    packs = max(1, -(-blocks.count() // ZONES))
    zones = stored(blocks.groupBy("width", F.pmod(F.xxhash64("block"), F.lit(packs)).alias("pack")).agg(
        F.collect_list(F.struct("block", "label", "low", "high")).alias("zones")).drop("pack"), "zone-maps")
    window = lambda ask, low, high: F.struct(ask.cast("int").alias("ask"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    asking = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").dropDuplicates(["vec_id"])
    best = stored(best_in_windows(asking.withColumn("windows", everything), blocks, zones, positives, True).select(
        "vec_id", F.col("rank").alias("ask"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Scores are whole numbers, so the window's edges are rounded inwards.
    score = F.col("positive_score")
    windows = best.groupBy("vec_id").agg(F.collect_list(window(
        F.col("ask"), F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100))).alias("windows"))
    found = best_in_windows(asking.join(windows, "vec_id"), blocks, zones, negatives, False)
    return found.join(best, ["vec_id", "ask"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
