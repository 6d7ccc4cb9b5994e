"""Document quality by a vote of the most similar labelled documents.

A text becomes a bag of terms: its words, the shapes of its words (case, digits, the marks around
them) and whether its words keep repeating. Terms are hashed into a fixed number of columns,
weighted by how rare they are among all documents, and reduced to a few latent directions by a
singular value decomposition of the labelled texts. In that space every document is compared with
every labelled one, block by block, and the nearest vote with their label, each weighted by its
similarity. The comparison is exact: there is no index that could miss a neighbour.

The labelled vectors are bounded by ``max_rows`` and so may be broadcast. Term counts come from all
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import slices

#: Columns for words and for shapes of words.
WORDS, SHAPES = 2048, 1024
COLUMNS = WORDS + SHAPES
#: Latent directions, and nearest labelled documents that vote.
DIRECTIONS, NEIGHBOURS = 32, 25
#: Similarities are raised to this power before they weigh a vote.
SHARPNESS = 8
#: Characters of distinct words that a worker remembers before it starts afresh.
MEMORY = 3_000_000
#: Documents reduced and compared together.
BLOCK = 256

RUNS = re.compile(r"([^\W\d_]+)|\d+|([^\w])\2*")


def word_shape(word: str) -> str:
    """Runs of letters and digits as one sign each, capitals told apart; a repeated mark as two."""
    def sign(run: re.Match) -> str:
        if letters := run[1]:
            return "a" if letters.islower() else "A" if letters.isupper() else "Aa"
        return run[0][:2] if run[2] else "0"

    return RUNS.sub(sign, word[:64])


class Terms(dict):
    """Column numbers of a word and of its shape, found on first use, packed in one number."""

    held = 0

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            shape = "a" if word.islower() else "A" if word.isupper() else "Aa"
        else:
            shape = word_shape(word)
        found = (crc32(word.lower().encode("utf-8", "surrogatepass")) % WORDS << 16
                 | WORDS + 1 + crc32(shape.encode("utf-8", "surrogatepass")) % (SHAPES - 1))
        if self.held < MEMORY:
            self.held += len(word)
            self[word] = found
        return found


def term_counts(texts: list[str | None], known: Terms) -> np.ndarray:
    """How often each term column occurs in each text, one row per text. Column ``WORDS`` holds the
    number of words where a quarter of them or more repeat the word before, else 0."""
    words = [(text or "").split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(words)), sizes)
    at = owner * COLUMNS
    out = np.bincount(np.concatenate([at + (found >> 16), at + (found & 0xFFFF)]), minlength=len(words) * COLUMNS)
    out = out.astype(np.float32).reshape(len(words), COLUMNS)
    again = np.bincount(owner[1:][(found[1:] == found[:-1]) & (owner[1:] == owner[:-1])], minlength=len(words))
    out[:, WORDS] = np.where(4 * again >= np.maximum(sizes, 1), sizes, 0)
    return out


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity; words and shapes each have norm 1, or 0 if there are none."""
    out = np.log1p(counts) * rarity
    for part in (out[:, :WORDS], out[:, WORDS:]):
        part /= np.maximum(np.sqrt((part ** 2).sum(axis=1, keepdims=True)), 1e-9)
    return out


@dataclass(frozen=True)
class VotingModel:
    """What a vote needs: rarity of terms, latent directions, and labelled vectors of length 1."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def reduce(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1; zero for texts without words."""
        found = weigh(counts, self.rarity) @ self.directions
        return found / np.maximum(np.sqrt((found ** 2).sum(axis=1, keepdims=True)), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest labelled documents, weighted by similarity.
        Ties for the last places are all let in. Without labels every score is one half."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.reduce(counts) @ self.vectors.T
        last = np.partition(near, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] if near.shape[1] > NEIGHBOURS else near.min(axis=1)
        row, voter = np.nonzero(near >= np.maximum(last, 1e-6)[:, None])
        weight = near[row, voter].astype(np.float64) ** SHARPNESS
        # A small vote of the overall share decides for texts that resemble nothing.
        votes = np.bincount(row, weight * self.labels[voter], len(near)) + 1e-6 * self.labels.mean()
        return np.clip(votes / (np.bincount(row, weight, len(near)) + 1e-6), 0, 1)


def rarity_of_terms(documents: DataFrame) -> np.ndarray:
    """Logarithm of how few of all documents hold each term column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, rows = Terms(), np.zeros(COLUMNS, np.int64), 0
        for part in slices(batches, 0, 1_000_000):
            for k in range(0, part.num_rows, BLOCK):
                counts = term_counts(part.column(0).slice(k, BLOCK).to_pylist(), known)
                held += (counts > 0).sum(axis=0)
                rows += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS + 1), pa.int32()), pa.array(np.r_[held, rows])],
                                         names=["term", "documents"])

    found = np.zeros(COLUMNS + 1)
    for row in (documents.select("text").mapInArrow(count, "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        found[row["term"]] = row["documents"]
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32) + 0.1


def latent_directions(x: np.ndarray, count: int, seed: int = 11) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration."""
    count = min(count, *x.shape)
    found = np.random.default_rng(seed).standard_normal((x.shape[1], count)).astype(np.float32)
    for _ in range(12):
        found = np.linalg.qr(x.T @ (x @ found))[0]
    return found


def fit(counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray) -> VotingModel:
    """A model from term counts of labelled texts."""
    directions = latent_directions(weigh(counts, rarity), DIRECTIONS) if len(labels) else np.zeros((COLUMNS, 1), np.float32)
    empty = VotingModel(rarity, directions, np.zeros((0, 1), np.float32), np.zeros(0))
    return VotingModel(rarity, directions, empty.reduce(counts), labels.astype(np.float64)) if len(labels) else empty


def fit_on(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = 3000) -> VotingModel:
    """Fit on at most ``max_rows`` of the ``documents`` (doc_id, text) that have a 0 or 1 in column
    ``label`` of ``labels`` (doc_id, ...), chosen by a hash of their ids. Of a repeated id one text
    counts, and the label 1 if it has both. Rarity of terms is taken over all documents."""
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the terms that occur leave a task."""
        known = Terms()
        for part in slices(batches, 2, 1_000_000):
            counts = [term_counts([t], known)[0] for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([np.flatnonzero(c).astype("<i4").tobytes() for c in counts]),
                 pa.array([c[c > 0].astype("<f4").tobytes() for c in counts])], names=["doc_id", "label", "at", "n"])

    rows = texts.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        pack, "doc_id long, label int, at binary, n binary").collect()
    rows.sort(key=lambda r: r["doc_id"])
    counts = np.zeros((len(rows), COLUMNS), np.float32)
    for out, row in zip(counts, rows):
        out[np.frombuffer(row["at"], "<i4")] = np.frombuffer(row["n"], "<f4")
    return fit(counts, np.array([r["label"] for r in rows]), rarity_of_terms(documents))


def score_documents(documents: DataFrame, model: VotingModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of whole texts in ``documents``
    (doc_id, text; other columns are ignored).

    Null texts count as empty; texts without words get the labelled documents' overall share.
    Repeated rows are scored each; an empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms()
        for part in slices(batches, 1, 1_000_000):
            found = [shared.value.score(term_counts(part.column(1).slice(k, BLOCK).to_pylist(), known))
                     for k in range(0, part.num_rows, BLOCK)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.concatenate(found), pa.float64())],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
