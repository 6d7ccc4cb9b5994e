"""Align the tokens of two tokenizers by the places where both end.

Both tokenizers read the same bytes, so each gives an ascending list of byte offsets at which its
tokens end. Merging the two lists shows where both end; those offsets cut a text into groups, the
smallest runs of tokens that cover the same bytes on either side. All texts of a batch are merged as
one long pair of lists. A merge path divides the work: binary searches along diagonals cut it into
pieces of equal length that don't depend on each other. Each piece reports the ends that it sees on
both sides, and an end that falls on a cut between pieces is put together from its two halves.

Tokens of one group are linked. How many documents link a pair of ids says how well the two ids
correspond; each document is then judged by the counts of its links.

Neither tokenizer merges across a single space between two other characters. So texts are cut
there, and pieces that occur again and again are encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.staging import slices, stored
from cartlens.llm.tokens import LONE_SPACE, WORDS, byte_symbols

if TYPE_CHECKING:
    import tiktoken

#: Merge steps in one piece.
STEPS = 1 << 16
#: Links held at a time.
LINKS = 1 << 20
#: Characters of pieces that a worker remembers for one task, and pairs that it counts before it
#: hands them on.
MEMORY, PAIRS = 3_000_000, 500_000
#: Pairs whose counts are broadcast at most (12 bytes each); more are joined.
BROADCAST_PAIRS = 4_000_000


def cut_at(a: np.ndarray, b: np.ndarray, step: int) -> int:
    """How many of ``a`` are among the first ``step`` of both ascending lists merged, ``a`` first
    where they are equal: a binary search along the merge's diagonal."""
    low, high = max(0, step - len(b)), min(step, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[step - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly ascending lists of the values that both hold."""
    cuts = [(k, step - k) for step in range(0, len(a) + len(b), steps) for k in [cut_at(a, b, step)]]
    in_a, in_b = [], []
    for (a0, b0), (a1, b1) in zip(cuts, [*cuts[1:], (len(a), len(b))]):
        if b0 < b1 and a0 and a[a0 - 1] == b[b0]:
            # The cut fell between the two halves of a shared end.
            in_a.append([a0 - 1])
            in_b.append([b0])
        merged = np.concatenate([a[a0:a1], b[b0:b1]])
        order = np.argsort(merged, kind="stable")
        twice = np.flatnonzero(merged[order[1:]] == merged[order[:-1]])
        in_a.append(a0 + order[twice])
        in_b.append(b0 + order[twice + 1] - (a1 - a0))
    join = lambda parts: np.concatenate([np.zeros(0, int), *parts]).astype(int)
    return join(in_a), join(in_b)


def byte_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level tokenizer in a ``tokenizers`` file, with the bytes of each id. Ids of its
    vocabulary follow the order of its merges; strings of special tokens are plain text to it."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    codes = {c: b for b, c in byte_symbols().items()}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(codes.__getitem__, t)): k for t, k in spec["model"]["vocab"].items() if t not in special}
    texts = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        texts[k] = token
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), texts


class WordPieces(dict):
    """Little-endian unsigned 32-bit ids of the piece tokenizer for strings that stand alone or follow
    a single space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.held = 0
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{path} holds pieces that reach across a space")
        self.texts = [bytes([int(n[3:5], 16)]) if self.model.is_byte(k) else n.replace("▁", " ").encode()
                      for k, n in enumerate(names)]

    def learn(self, pieces: Iterable[str]) -> None:
        if self.held > MEMORY:
            self.clear()
            self.held = 0
        new = [*set(pieces).difference(self)]
        self.held += sum(map(len, new))
        self.update((piece, array("I", ids).tobytes()) for piece, ids in zip(new, self.model.encode(new, num_threads=1)))


class PairEncoder:
    """Ids of both tokenizers for whole texts with a space put before them."""

    def __init__(self, a_path: str, b_path: str):
        (self.a, self.a_texts), self.b = byte_encoding(a_path), WordPieces(b_path)
        self.a_sizes, self.b_sizes = (np.array([*map(len, texts)]) for texts in (self.a_texts, self.b.texts))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both sides; none for null and empty texts and those whose bytes the piece
        tokenizer changes. The byte-level one keeps them always."""
        cut = []
        for text in texts:
            pieces = text.split(" ") if text else []
            # White space at the edge of a piece means that not every space stands alone.
            if text and (not all(pieces) or len(text) > len(pieces) - 1 + sum(map(len, map(str.strip, pieces)))):
                pieces = LONE_SPACE.split(text)
            cut.append(pieces)
        self.b.learn(chain.from_iterable(cut))
        out = []
        for text, pieces in zip(texts, cut):
            a, b = b"", b"".join(map(self.b.__getitem__, pieces))
            if text and b"".join(map(self.b.texts.__getitem__, memoryview(b).cast("I"))) == (source := " " + text).encode():
                a = self.a.encode_to_numpy(source).tobytes()
            out.append((a, b if a else b""))
        return out


@lru_cache(maxsize=1)
def pair_encoder(a_path: str, b_path: str) -> PairEncoder:
    """One encoder per worker process and pair of files."""
    return PairEncoder(a_path, b_path)


class Alignment:
    """Groups and links of a run of texts, given each text's ids of both sides."""

    def __init__(self, encoded: list[tuple[bytes, bytes]], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*encoded))
        self.a_starts, self.b_starts = (np.cumsum([0, *(len(x) // 4 for x in side)]) for side in zip(*encoded))
        # Texts follow each other, so one merge serves them all; every text's last end is shared.
        a_last, b_last = shared_ends(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))
        self.a_first, self.b_first = np.r_[0, a_last + 1], np.r_[0, b_last + 1]
        self.group_starts = np.searchsorted(self.a_first, self.a_starts)
        self.a_in, self.b_in = np.diff(self.a_first), np.diff(self.b_first)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text's groups."""
        return np.diff(np.r_[0, np.cumsum(values)][self.group_starts])

    def written(self, words: list[str], a_ids: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``. ``words`` are all ids of both sides with a
        comma, then all with the sign that ends their side of a group."""
        a_group, b_group = (np.repeat(np.arange(len(n)), n) for n in (self.a_in, self.b_in))
        a_code, b_code = self.a.copy(), self.b + a_ids
        a_code[self.a_first[1:] - 1] += len(words) // 2
        b_code[self.b_first[1:] - 1] += len(words) // 2
        line = np.empty(len(a_code) + len(b_code), np.int64)
        line[np.arange(len(a_code)) + self.b_first[a_group]] = a_code
        line[np.arange(len(b_code)) + self.a_first[b_group + 1]] = b_code
        parts, ends = [*map(words.__getitem__, line.tolist())], self.a_starts + self.b_starts
        return ["".join(parts[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:])]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text number and pair of ids (a * 2^32 + b) of every link, some at a time."""
        group = np.repeat(np.arange(len(self.a_in)), self.a_in)
        owner = np.repeat(np.arange(len(self.a_starts) - 1), np.diff(self.a_starts))
        partners = self.b_in[group]
        total = np.cumsum(partners)
        at = 0
        while at < len(group):
            stop = max(at + 1, int(np.searchsorted(total, total[at] - partners[at] + LINKS, side="right")))
            n = partners[at:stop]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.b_first[group[at:stop]], n)
            yield np.repeat(owner[at:stop], n), np.repeat(self.a[at:stop], n) << 32 | self.b[place]
            at = stop


def add_up(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their values."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(values), len(found)).astype(np.int64)


KINDS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pairs binary, times binary")


def align_texts(documents: DataFrame, a_tokenizer: str, b_tokenizer: str) -> DataFrame:
    """Align each text of ``documents`` (doc_id, text): numbers of tokens, groups and links, a digest
    of the groups, and the distinct linked ``pairs`` of ids with how many ``times`` each occurs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(a_tokenizer, b_tokenizer)
        ids = [*map(str, range(len(encoder.a_texts))), *map(str, range(len(encoder.b.texts)))]
        a_ids = len(encoder.a_texts)
        words = [i + "," for i in ids] + [i + "|" for i in ids[:a_ids]] + [i + ";" for i in ids[a_ids:]]
        for part in slices(batches, 1, 500_000):
            found = Alignment(encoder.encode(part.column(1).to_pylist()), encoder.a_sizes, encoder.b_sizes)
            held: list[list] = [[] for _ in range(part.num_rows)]
            for owner, pairs in found.links():
                order = np.lexsort((pairs, owner))
                owner, pairs = owner[order], pairs[order]
                new = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])])
                times, whose = np.diff(np.r_[new, len(pairs)]), owner[new]
                cuts = np.searchsorted(whose, np.arange(whose[0], whose[-1] + 2))
                for k, i, j in zip(range(whose[0], whose[-1] + 1), cuts[:-1], cuts[1:]):
                    if i < j:
                        held[k].append((pairs[new[i:j]], times[i:j]))
            sums = [(*add_up(*zip(*some)),) if len(some) > 1 else some[0] if some else (np.zeros(0), np.zeros(0)) for some in held]
            texts = found.written(words, a_ids)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.diff(found.a_starts)), pa.array(np.diff(found.b_starts)),
                pa.array(np.diff(found.group_starts)), pa.array(found.per_text(found.a_in * found.b_in)),
                pa.array([sha256(t.encode()).hexdigest() if t else "" for t in texts]),
                pa.array([p.astype("<i8").tobytes() for p, _ in sums], pa.binary()),
                pa.array([n.astype("<u4").tobytes() for _, n in sums], pa.binary())],
                names=[kind.split()[0] for kind in KINDS.split(", ")])
        encoder.b.clear()
        encoder.b.held = 0

    return documents.select("doc_id", "text").mapInArrow(align, KINDS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many link it) and ``best`` (whether no other pair with the same
    first id is linked by more)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs are added up within the task before they move."""
        def row(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["pair", "documents"])

        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in slices(batches, 0):
            new = np.frombuffer(b"".join(part.column(0).to_pylist()), "<i8")
            keys, sums = add_up([keys, new], [sums, np.ones(len(new))])
            if len(keys) > PAIRS:
                yield row(keys, sums)
                keys, sums = keys[:0], sums[:0]
        yield row(keys, sums)

    found = aligned.select("pairs").mapInArrow(count, "pair long, documents long")
    found = found.groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return found.withColumn("best", F.col("documents") == most)


def judge_links(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add each document's ``n_best`` and ``count_sum`` in place of its pairs. Counts of up to
    ``broadcast_pairs`` pairs go to every task, more are joined; the result is the same."""
    given = aligned.columns
    columns = [c for c in given if c not in ("pairs", "times")]
    if counts.count() <= broadcast_pairs:
        table = counts.toPandas().sort_values("pair")
        shared = aligned.sparkSession.sparkContext.broadcast(
            (table["pair"].to_numpy(), table["documents"].to_numpy(np.int32), table["best"].to_numpy(bool)))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, documents, best = shared.value
            at_pairs, at_times = given.index("pairs"), given.index("times")
            for part in slices(batches, at_pairs):
                found = []
                for own, times in zip(part.column(at_pairs).to_pylist(), part.column(at_times).to_pylist()):
                    at, n = np.searchsorted(pairs, np.frombuffer(own, "<i8")), np.frombuffer(times, "<u4").astype(np.int64)
                    found.append((int(n[best[at]].sum()), int((n * documents[at]).sum())) if len(n) else (0, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(given.index(c)) for c in columns]
                    + [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=[*columns, "n_best", "count_sum"])

        kinds = ", ".join(f"{n} {t}" for n, t in aligned.select(columns).dtypes)
        return aligned.mapInArrow(look_up, f"{kinds}, n_best long, count_sum long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, 1_000_000):
            sizes = [len(p) // 8 for p in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column(0).to_numpy(), sizes)),
                 pa.array(np.frombuffer(b"".join(part.column(1).to_pylist()), "<i8")),
                 pa.array(np.frombuffer(b"".join(part.column(2).to_pylist()), "<u4").astype(np.int64))],
                names=["row", "pair", "times"])

    # Document ids may repeat or be null, so each row gets a key of its own.
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-rows")
    links = rows.select("row", "pairs", "times").mapInArrow(unpack, "row long, pair long, times long")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        *columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))


def align_tokenizers(documents: DataFrame, a_tokenizer: str, b_tokenizer: str,
                     broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align a byte-level tokenizer (a, reads a space and the text) with a piece tokenizer (b, puts
    the space itself) over whole texts of ``documents`` (doc_id, text; other columns are ignored).

    Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``,
    ``n_best`` (links whose pair of ids is linked by as many documents as any with the same a id)
    and ``count_sum`` (those documents, added up over links). Null and empty texts, and those whose
    bytes one of the tokenizers doesn't keep, have no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own; an empty table gives no rows.
    """
    aligned = stored(align_texts(documents, a_tokenizer, b_tokenizer), "aligned-texts")
    counts = stored(pair_counts(aligned), "pair-counts")
    return judge_links(aligned, counts, broadcast_pairs)
