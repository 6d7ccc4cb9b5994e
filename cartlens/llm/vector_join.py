"""Near-duplicate vectors by a pigeonhole join over subspaces.

For unit vectors a cosine of at least c means a squared distance of at most ``2 - 2c``. The vectors
are rotated and split into blocks of components. If the whole squared distance stays within that
budget, at least one block stays within its share. So each block is joined by range on its own, in
a grid over its first components, and whatever any block finds is verified on the whole vectors.

A pair that several blocks find counts for the first of them only, which each task can tell by
itself. So no pairs are emitted: a task returns, for every vector, its number of new links and the
vectors' groups it saw, which stay in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.staging import stored

BLOCKS = 4
#: Leading components of a block that its grid is laid over.
GRID = 3
#: Rows of one grid cell compared in one task, on either side.
SIDE_ROWS = 4096


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, which spreads differences evenly over the blocks. It is worked out once
    per worker process and width."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def block_edges(width: int) -> np.ndarray:
    return np.linspace(0, width, min(BLOCKS, width) + 1).astype(int)


def count_links(left: np.ndarray, right: np.ndarray, block: int, budget: float, threshold: float) -> np.ndarray:
    """Which rows of ``right`` each row of ``left`` links with and first meets in ``block``. Both
    hold unit vectors; distances are taken in the rotated space, cosines in the given one."""
    turn, edges = rotation(left.shape[1]), block_edges(left.shape[1])
    a, b = left @ turn, right @ turn
    shares = np.diff(edges) / left.shape[1]

    def near(k: int) -> np.ndarray:
        x, y = a[:, edges[k]:edges[k + 1]], b[:, edges[k]:edges[k + 1]]
        return (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T <= budget * shares[k] + 1e-9

    found = near(block)
    for earlier in range(block):
        if not found.any():
            break
        found &= ~near(earlier)
    rows, others = np.nonzero(found)
    for at in range(0, len(rows), 1 << 16):
        i, j = rows[at:at + (1 << 16)], others[at:at + (1 << 16)]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return found


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label; other columns are ignored) of equal label with a
    cosine of at least ``threshold``: ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id
    reachable) and ``kept`` (whether that is its own), one row per row.

    Vectors that are null, of zero length or hold null or non-finite components, and those without
    a label, link with nothing. Only vectors of equal length are compared. Equal vectors are
    compared with others once, then counted as often as they occur. An empty table gives no rows.
    """
    budget = 2 - 2 * threshold
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.col("v").isNotNull() & good & F.exists("v", lambda x: x != 0)
    # Adding 0 makes -0.0 and 0.0 one value.
    members = rows.where(usable).select("vec_id", "label", F.transform("v", lambda x: x + 0.0).alias("v"))
    distinct = stored(members.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
                      "distinct-vectors")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own cell of every block's grid (side 0) and in all cells that hold
        whatever could be within the block's share (side 1)."""
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                out = []
                for label, v, first, copies in zip(*(part.column(k).to_pylist() for k in range(4))):
                    v = np.array(v)
                    v = v / np.abs(v).max()
                    v /= np.sqrt((v ** 2).sum())
                    turned, edges = v @ rotation(len(v)), block_edges(len(v))
                    data = v.astype("<f8").tobytes()
                    for k in range(len(edges) - 1):
                        head = turned[edges[k]:edges[k + 1]][:GRID]
                        reach = np.sqrt(budget * (edges[k + 1] - edges[k]) / len(v)) + 1e-9
                        cell = max(4 * reach, 1e-6)
                        home = np.floor(head / cell).astype(int)
                        low, high = (np.floor((head + s * reach) / cell).astype(int) for s in (-1, 1))
                        name = f"{label}|{len(v)}|{k}|"
                        out.append((name + ",".join(map(str, home)), 0, k, first, copies, data))
                        cells = np.stack(np.meshgrid(*[np.arange(a, b + 1) for a, b in zip(low, high)]), -1)
                        out += [(name + ",".join(map(str, c)), 1, k, first, copies, data)
                                for c in cells.reshape(-1, len(head))]
                kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, kinds)],
                                                 names=["cell", "side", "block", "first", "copies", "data"])

    dealt = stored(distinct.select("label", "v", "first", "copies").mapInArrow(
        spread, "cell string, side int, block int, first long, copies long, data binary"), "vector-cells")
    # Cells with more rows than a task compares at once are cut on both sides, and every part of
    # one side meets every part of the other.
    sizes = dealt.groupBy("cell").agg(F.sum(1 - F.col("side")).alias("own"), F.count("*").alias("all"))
    parts = lambda n: F.ceil(n / F.lit(SIDE_ROWS)).cast("int")
    sizes = sizes.where("own > 0 and all - own > 1").select(
        "cell", parts(F.col("own")).alias("own_parts"), parts(F.col("all") - F.col("own")).alias("other_parts"))
    mine = F.when(F.col("side") == 0, F.col("own_parts")).otherwise(F.col("other_parts"))
    theirs = F.when(F.col("side") == 0, F.col("other_parts")).otherwise(F.col("own_parts"))
    cut = (dealt.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("first"), mine))
           .withColumn("meets", F.explode(F.sequence(F.lit(0), theirs - 1)))
           .withColumn("task", F.when(F.col("side") == 0, F.col("part") * 65536 + F.col("meets"))
                       .otherwise(F.col("meets") * 65536 + F.col("part")))
           .select("cell", "task", "side", "block", "first", "copies", "data"))

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        own, other = (cell[cell["side"] == s] for s in (0, 1))
        if not len(own) or not len(other):
            return pd.DataFrame({"first": [], "links": [], "root": []})
        read = lambda part: np.frombuffer(b"".join(part["data"]), "<f8").reshape(len(part), -1)
        right, ids, copies = read(other), other["first"].to_numpy(), other["copies"].to_numpy()
        block = int(cell["block"].iloc[0])
        links, root = [], []
        for at in range(0, len(own), 512):
            some = own.iloc[at:at + 512]
            found = count_links(read(some), right, block, budget, threshold)
            found &= some["first"].to_numpy()[:, None] != ids
            links.append(found @ copies)
            root.append(found)
        return star_links(own["first"].to_numpy(), ids, np.concatenate(links), np.concatenate(root))

    seen = stored(cut.groupBy("cell", "task").applyInPandas(compare, "first long, links long, root long"), "vector-links")
    groups = components(seen.where("root is not null").select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = seen.groupBy("first").agg(F.sum("links").alias("links"))
    found = (distinct.join(links, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    linked = members.join(found, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def star_links(own: np.ndarray, ids: np.ndarray, links: np.ndarray, found: np.ndarray) -> pd.DataFrame:
    """Number of links of every own row, and links enough to keep connected what ``found``
    connects: each row with its group's smallest id, instead of all pairs."""
    everyone, at = np.unique(np.concatenate([own, ids]), return_inverse=True)
    left, right = at[:len(own)], at[len(own):]
    label = np.arange(len(everyone))
    while True:
        # The smallest label among the linked rows, both ways, until nothing changes.
        before = label.copy()
        reach = np.where(found, label[right], len(everyone)).min(axis=1)
        np.minimum.at(label, left, reach)
        back = np.where(found, label[left][:, None], len(everyone)).min(axis=0)
        np.minimum.at(label, right, back)
        label = np.minimum(label, label[label])
        if (label == before).all():
            break
    joined = label != np.arange(len(everyone))
    return pd.concat([
        pd.DataFrame({"first": own, "links": links, "root": pd.array([None] * len(own), "Int64")}),
        pd.DataFrame({"first": everyone[joined], "links": 0, "root": pd.array(everyone[label[joined]], "Int64")})])
