"""Groups of near-duplicate texts by an exact Jaccard join over word shingles.

Two texts link if their shingle sets overlap enough. All shingles are put in one order, rare ones
first; then two linked sets must share a shingle among the first few of both (the prefix), and only
prefixes are indexed. The join skips work by relations between sets:

* Equal sets are one set from the start.
* Index lists are cut into blocks by set size and by the shingle's position in its set. Size and
  position bound the overlap that is still possible, so whole blocks are skipped.
* Jaccard distance is a metric. In every index list each set is first compared with the list's
  leader, the set with the fewest rarer shingles. Among edited copies of a text that is the text
  itself, which links with copies that don't link with each other. Sets that link with a leader have their answer from it: they are in its
  group, and pairs within a group are never compared. Long lists that still hold several groups get
  further leaders. What then still meets across groups is compared pair by pair.

How rare a shingle is comes from hashed counters over all texts. Their number follows the input up
to a fixed bound. They only set the order, so a collision can cost time but never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.staging import slices, stored

#: At most 2 ** MAX_BITS counters of one byte are broadcast (16 MB).
MAX_BITS = 24
#: Ids of 8 bytes that are broadcast at most (16 MB).
MAX_BROADCAST_IDS = 2_000_000
#: Lists with more members than this get further leaders while they hold several groups.
CROWDED, MORE_LEADERS = 12, 3
#: Counters travel in parts of this many.
PART = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles. A to Z are lower-cased and words
    stand between ASCII white space. A text of fewer words is one shingle; without words, none."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    out = hashes[:len(words) - width + 1].copy()
    for k in range(1, width):
        out ^= out >> np.uint64(29)
        out *= MIX
        out += hashes[k:len(words) - width + 1 + k]
    out ^= out >> np.uint64(32)
    out *= MIX
    return np.unique(out ^ out >> np.uint64(29))


def set_marks(texts: DataFrame, width: int) -> DataFrame:
    """``id``, ``size`` and ``signature`` (equal for equal sets only) of whole texts."""
    from hashlib import blake2b

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            sets = [shingles(t, width) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.astype("<u8").tobytes(), digest_size=16).digest() for s in sets], pa.binary())],
                names=["id", "size", "signature"])

    return texts.mapInArrow(build, "id long, size long, signature binary")


def restrict(texts: DataFrame, ids: DataFrame, how: str, key: str = "id") -> DataFrame:
    """Keep the texts that are (``left_semi``) or aren't (``left_anti``) among ``ids``. The ids
    are broadcast if they are few enough, so that texts needn't move; else both sides do."""
    return texts.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, key, how)


def shingle_counters(texts: DataFrame, width: int, total: int) -> np.ndarray:
    """Logarithmic counters of how many texts hold a shingle of each hash; ``total`` is the number
    of shingles."""
    bits = int(min(MAX_BITS, max(16, np.ceil(np.log2(total + 1)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in slices(batches, 1):
            items = np.concatenate([shingles(t, width) for t in batch.column(1).to_pylist()])
            at, times = np.unique(items >> np.uint64(64 - bits), return_counts=True)
            counts[at.astype(np.int64)] += times.astype(np.uint32)
        for k in range(0, 1 << bits, PART):
            if (part := counts[k:k + PART]).any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k // PART], pa.int32()), pa.array([squeeze(part.tobytes())])], names=["part", "counts"])

    def squeeze(data: bytes) -> bytes:
        import zstandard

        return zstandard.ZstdCompressor(level=1).compress(data)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        expand, sums = zstandard.ZstdDecompressor().decompress, {}
        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(expand(data), np.uint32).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array([*sums], pa.int32()),
                 pa.array([np.round(16 * np.log2(1 + s)).clip(0, 255).astype(np.uint8).tobytes() for s in sums.values()])],
                names=["part", "counts"])

    out = np.zeros(1 << bits, np.uint8)
    kind = "part int, counts binary"
    for row in texts.mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        out[row["part"] * PART:(row["part"] + 1) * PART] = np.frombuffer(row["counts"], np.uint8)
    return out


def index_prefixes(texts: DataFrame, width: int, counters: np.ndarray, percent: int) -> DataFrame:
    """One row for each shingle in the prefix of each set: ``token``, ``id``, ``size``,
    ``position`` (from 0)."""
    shared = texts.sparkSession.sparkContext.broadcast(counters)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        shift = np.uint64(64 - int(np.log2(len(rank))))
        for part in slices(batches, 1):
            tokens, ids, sizes, positions = [], [], [], []
            for set_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                items = shingles(text, width)
                if not len(items):
                    continue
                # A partner shares at least this share of the set, rounded up.
                kept = len(items) - -(-percent * len(items) // 100) + 1
                order = np.lexsort((items, rank[(items >> shift).astype(np.int64)]))[:kept]
                tokens.append(items[order].view(np.int64))
                ids.append(np.full(kept, set_id))
                sizes.append(np.full(kept, len(items)))
                positions.append(np.arange(kept))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (tokens, ids, sizes)]
                    + [pa.array(np.concatenate(positions).astype(np.int32))],
                    names=["token", "id", "size", "position"])

    return texts.mapInArrow(index, "token long, id long, size long, position int")


def possible(a_size, a_position, b_size, b_position, percent: int):
    """Whether two sets that share a shingle at these positions, and none before, can link."""
    rest = F.least(a_size - a_position, b_size - b_position)
    return rest * (100 + percent) >= percent * (a_size + b_size)


def verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link. Only texts in a pair are read for it, and sets are compared
    row by row, so that a task never holds more than two of them beside its sort buffers."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, 1_000_000):
            sets = [shingles(t, width).view(np.int64) for t in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["id", "items"])

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    sets = restrict(texts, ids, "left_semi").mapInArrow(build, "id long, items array<long>")
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("a_items"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("b_items"))
    common = F.size(F.array_intersect("a_items", "b_items")).cast("long")
    total = F.size("a_items").cast("long") + F.size("b_items")
    return (pairs.join(left, "a").join(right, "b")
            .where(common * (100 + percent) >= total * percent).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``documents`` (doc_id, text; other columns are ignored) whose shingle sets of
    ``width`` words have a Jaccard similarity of at least ``percent``: ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id reachable by links.

    Null texts and texts without words link with nothing. Repeated rows are in one group. An empty
    table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    marks = stored(set_marks(texts, width), "set-marks")
    texts = texts.where("id is not null")
    # One set stands for all equal ones.
    heads = marks.where("size > 0").groupBy("signature").agg(F.min("id").alias("head"))
    copies = stored(marks.join(heads, "signature").where("id != head").select("id"), "copies")
    texts = restrict(texts, copies, "left_anti")
    counters = shingle_counters(texts, width, marks.agg(F.sum("size")).first()[0] or 0)
    index = stored(index_prefixes(texts, width, counters, percent), "set-index")
    # Most shingles occur in one set only and can't link anything.
    index = stored(index.join(index.groupBy("token").count().where("count > 1").select("token"), "token"), "shared-index")

    # Lists are read in bands of size: linked sets lie in the same band or in neighbouring ones.
    band = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / percent)) + 1e-9)
    lists = index.withColumn("band", band.cast("int"))
    leaders = lists.groupBy("token", "band").agg(
        F.min(F.struct("position", "id", "size")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = (lists.join(leaders, ["token", "band"]).where(F.col("id") != F.col("leader.id"))
            .where(possible(F.col("size"), F.col("position"), F.col("leader.size"), F.col("leader.position"), percent))
            .select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct())
    near = stored(near, "leader-pairs")
    links = stored(verify(near, texts, width, percent), "leader-links")
    groups = stored(components(links), "leader-groups")
    # A set also visits the next band's list if its position leaves room for any set there.
    largest = (F.col("size") - F.col("position")) * (100 + percent) / percent - F.col("size")
    next_band = F.when(largest >= F.pow(F.lit(100 / percent), F.col("band") + 1) * (1 - 1e-6), F.col("band") + 1)
    probes = lists.withColumn("home", F.col("band")).withColumn("band", F.explode(F.array("band", next_band)))
    probes = probes.where("band is not null")
    # Pairs across the groups of a crowded list would be many. Further leaders, one for each list at a
    # time, first join what belongs together. Most lists are short, so the crowded ones are set apart once.
    long_lists = probes.groupBy("token", "band").count().where(F.col("count") > CROWDED).select("token", "band")
    crowded = stored(probes.join(long_lists, ["token", "band"]), "crowded-lists")
    for turn in range(MORE_LEADERS):
        next_pairs = stored(further_leader_pairs(crowded, groups, turn, percent).distinct().join(
            near, ["a", "b"], "left_anti"), "further-leader-pairs")
        if not next_pairs.limit(1).count():
            break
        near = near.union(next_pairs)
        links = links.union(stored(verify(next_pairs, texts, width, percent), "further-leader-links"))
        groups = stored(components(links), "leader-groups")

    # What is left to compare: members of different groups that meet in a list.
    probes = with_roots(probes, groups)
    mixed = (probes.groupBy("token", "band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low != high").select("token", "band"))
    open_lists = stored(probes.join(mixed, ["token", "band"]), "open-lists")
    across = stored(cross_pairs(open_lists, percent).distinct().join(
        near, ["a", "b"], "left_anti"), "cross-pairs")
    more = verify(across, texts, width, percent)
    found = components(links.union(more))

    found = found.withColumnRenamed("id", "head")
    return (marks.join(heads, "signature", "left").join(found, "head", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "head", "id").alias("component_id")))


def with_roots(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each set's ``root``: its group, or itself."""
    return lists.join(groups, "id", "left").withColumn("root", F.coalesce("component_id", "id")).drop("component_id")


def further_leader_pairs(lists: DataFrame, groups: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b), larger id first, of a new leader with all members of other groups, for each
    of the crowded ``lists`` with several groups. The leader is a member of the list's largest group, another one
    every ``turn``, so that what belongs to that group soon finds a partner there."""
    grouped = with_roots(lists, groups)
    member = F.struct(F.xxhash64("id", F.lit(turn)).alias("x"), "id", "size", "position")
    leaders = (grouped.groupBy("token", "band", "root").agg(F.count("*").alias("n"), F.max(member).alias("leader"))
               .groupBy("token", "band").agg(F.count("*").alias("groups"), F.max(F.struct("n", "leader", "root")).alias("largest"))
               .where("groups > 1").select("token", "band", "largest.leader", F.col("largest.root").alias("led")))
    return (grouped.join(leaders, ["token", "band"])
            .where((F.col("root") != F.col("led")) & possible(
                F.col("size"), F.col("position"), F.col("leader.size"), F.col("leader.position"), percent))
            .select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")))


def cross_pairs(open_lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a list and can still link, larger id first."""
    own = open_lists.where("band = home").select("token", "band", *(F.col(c).alias(f"x_{c}") for c in ("id", "root", "size", "position")))
    both = own.join(open_lists, ["token", "band"]).where(
        (F.col("x_root") != F.col("root")) & ((F.col("home") < F.col("band")) | (F.col("id") < F.col("x_id")))
        & (F.least("x_size", "size") * 100 >= percent * F.greatest("x_size", "size"))
        & possible(F.col("x_size"), F.col("x_position"), F.col("size"), F.col("position"), percent))
    return both.select(F.greatest("x_id", "id").alias("a"), F.least("x_id", "id").alias("b"))
