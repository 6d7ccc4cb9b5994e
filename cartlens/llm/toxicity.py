"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the letter triples they share as subsequences, where up to two
letters may lie between the three; every skipped letter costs a factor. So inflected insults, and
insults with letters dropped in, stay close to the plain word. Characters other than letters are
taken out of a word first, lone letters in a row are joined, and digits that stand for letters are
read as those.

Labels belong to documents, but a few words make a document toxic. Training therefore alternates:
the machine scores all words of the labelled documents, the highest-scoring words of each toxic
document stand for its toxic sentences, the highest-scoring words of clean documents are the
hardest counterexamples, and the machine is fitted again (multiple-instance learning).

The machine works on Nyström features: a word's kernel values against a fixed number of landmark
words. As those are inner products, the fitted machine folds into one weight per letter triple, and
scoring a word costs a few table look-ups whatever the number of landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import slices

#: Letters a triple may skip in all, and what each costs.
GAPS = [(1, 1, 0), (1, 2, 1), (2, 1, 1), (1, 3, 2), (2, 2, 2), (3, 1, 2)]
DECAY = 0.5
#: Longer words are read in overlapping windows of this many letters.
WINDOW = 24
LANDMARKS = 400
#: Characters of the words that a worker remembers before it starts afresh.
MEMORY = 4_000_000
#: Characters of text whose words are scored together, and words whose triples are held at a time.
RUN, TOGETHER = 2_000_000, 4_000

LETTERS = re.compile(r"[^\W\d_]+")
LONE_LETTERS = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
LOOKALIKES = str.maketrans("013457@$", "oieastas")
EDGE = 63
#: Score of a token without letters.
LOWEST = -2.0


#: Triples of a to z and the Latin-1 letters have a weight each; all others share ``HASHED`` more.
PLAIN, HASHED = 1 << 18, 1 << 19
MIX = np.int32(-1640531527)


def _codes() -> np.ndarray:
    """A code of 1..62 for every character below U+0100, so that a triple fits 18 bits: a to z,
    then the letters from U+00DF on one by one; all others share the rest."""
    codes = np.array([59 + c % 4 for c in range(0x100)], np.int32)
    codes[ord("a"):ord("z") + 1] = range(1, 27)
    codes[0xDF:0xFF] = range(27, 59)
    return codes


CODES = _codes()


def instances(word: str) -> list[str]:
    """The letter strings by which a lower-case, space-free token is judged: its runs of letters
    and, if it has several or holds digits, all its letters together with digits read as letters."""
    if word.isalpha():
        runs = [word]
    else:
        runs = LETTERS.findall(word)
        joined = "".join(LETTERS.findall(word.translate(LOOKALIKES)))
        if runs and joined != runs[0]:
            runs.append(joined)
    return [part for run in runs for part in (
        [run] if len(run) <= WINDOW else [run[k:k + WINDOW] for k in range(0, len(run) - WINDOW // 2, WINDOW // 2)])]


def tokens(text: str) -> list[str]:
    """Lower-case tokens between white space; lone letters in a row become one token."""
    found = text.lower().split()
    if [*map(len, found)].count(1) < 3:
        return found
    return found + [m[0].replace(" ", "") for m in LONE_LETTERS.finditer(" ".join(found))]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Triple codes and weights of words of up to ``WINDOW`` letters, one row each. A row's
    weights have norm 1; unused places have weight 0."""
    longest = max(map(len, words), default=0) + 5
    grid = np.zeros((len(words), longest), np.int32)
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(words)), sizes)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Letters of other scripts stand for themselves.
    other = flat >= len(CODES)
    grid[rows, places + 1] = np.where(other, flat, CODES[np.where(other, 0, flat)])
    grid[:, 0] = EDGE
    grid[np.arange(len(words)), sizes + 1] = EDGE
    width = longest - 4
    codes, weights = [], []
    for one, two, skipped in GAPS:
        a, b, c = grid[:, :width], grid[:, one:one + width], grid[:, one + two:one + two + width]
        codes.append(a << 12 | b << 6 | c)
        if other.any():
            mixed = (((a * MIX + b) * MIX + c) * MIX).view(np.uint32) >> 13
            codes[-1] = np.where((a | b | c) > EDGE, PLAIN + mixed.astype(np.int32), codes[-1])
        weights.append((c > 0) * np.float32(DECAY ** skipped))
    weights = np.concatenate(weights, axis=1)
    norm = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return np.concatenate(codes, axis=1), weights / np.maximum(norm, 1e-9)


def spread(words: list[str], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Kernel features of words as a dense matrix over the triples in ``used`` (all that occur, if
    not given), and those triples."""
    codes, weights = triples(words)
    if used is None:
        used = np.unique(codes[weights > 0])
    at = np.minimum(np.searchsorted(used, codes), len(used) - 1)
    weights = np.where(used[at] == codes, weights, 0)
    out = np.zeros((len(words), len(used)), np.float32)
    np.add.at(out, (np.repeat(np.arange(len(words)), codes.shape[1]), at.ravel()), weights.ravel())
    return out, used


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3,
            rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x1 = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.zeros(x1.shape[1])
    ridge = np.eye(x1.shape[1]) * penalty * weight.sum()
    inside = np.ones(len(x), bool)
    for _ in range(rounds):
        part, share = x1[inside], weight[inside]
        w = np.linalg.solve(ridge + (part * share[:, None]).T @ part, part.T @ (share * y[inside]))
        now = y * (x1 @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w[:-1], float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each letter triple, the machine's bias and the line that turns a document's two
    highest word scores into log odds. Three megabytes, whatever it was trained on."""

    weights: np.ndarray
    bias: float
    line: tuple[float, float, float]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each token: that of its highest-scoring instance; the lowest of all if it has
        no letters."""
        parts = [instances(w) for w in words]
        flat = [p for some in parts for p in some]
        out = np.full(len(words), LOWEST)
        scores = []
        for at in range(0, len(flat), TOGETHER):
            codes, weights = triples(flat[at:at + TOGETHER])
            scores.append((self.weights[codes] * weights).sum(axis=1) + self.bias)
        if flat:
            owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
            np.maximum.at(out, owner, np.concatenate(scores))
        return out

    def probability(self, highest: np.ndarray) -> np.ndarray:
        """For rows of the highest and second highest score of a document's distinct tokens."""
        return 1 / (1 + np.exp(-np.clip(highest @ self.line[:2] + self.line[2], -30, 30)))


UNSURE = ToxicityModel(np.zeros(PLAIN + HASHED, np.float32), 0.0, (0.0, 0.0, 0.0))


def train(texts: list[str | None], toxic: list[int], **options) -> ToxicityModel:
    """Fit a model on whole labelled texts; see :func:`train_on_words`."""
    return train_on_words([tokens(t or "") for t in texts], toxic, **options)


def train_on_words(bags: list[list[str]], toxic: list[int], rounds: int = 6, per_text: int = 3,
                   seed: int = 7, toxic_share: float | None = None) -> ToxicityModel:
    """Fit a model on the tokens of labelled texts. Without labels of both kinds every text scores 0.5.

    ``toxic_share`` is the share of toxic texts where the model will be used, if the given texts
    were chosen by label and have another one; probabilities are fitted to it."""
    y = np.array(toxic, bool)
    if not len(y) or y.all() or not y.any():
        return UNSURE
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {}
    words = [np.unique([number.setdefault(w, len(number)) for w in bag] or [-1]).astype(int) for bag in bags]
    names = np.array([*number, ""], dtype=object)  # the last stands for texts without words
    owner, flat = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words) % len(names)
    in_toxic = np.bincount(flat, y[owner], len(names))
    in_clean = np.bincount(flat, ~y[owner], len(names))
    # The first guess: words that toxic texts share and clean texts lack.
    score = np.log((in_toxic + 0.1) / y.sum()) - np.log((in_clean + 0.1) / (~y).sum())
    score[in_toxic + in_clean < 2] = min(0, score.min())
    starts = np.r_[0, np.flatnonzero(np.diff(owner)) + 1]
    model = None
    for _ in range(rounds):
        order = np.lexsort((-score[flat], owner))
        rank = np.arange(len(flat)) - np.repeat(starts, np.diff(np.r_[starts, len(flat)]))
        top, whose = flat[order], owner[order]
        best = score[top[starts]]
        near = score[top] >= np.repeat(best, np.diff(np.r_[starts, len(flat)])) - 0.5
        bad = np.unique(top[y[whose] & (rank < per_text) & near & (in_clean[top] == 0)])
        hard = np.unique(top[~y[whose] & (rank < 2)])
        hard = hard[np.argsort(-score[hard], kind="stable")[:3000]]
        good = np.unique(np.r_[hard, rng.choice(np.flatnonzero(in_clean), min(3000, (in_clean > 0).sum()), False)])
        pick = np.r_[bad[np.argsort(-in_toxic[bad], kind="stable")[:4000]], good]
        parts = [instances(w) for w in names[pick]]
        shown = [p for some in parts for p in some[:1]]
        label = np.array([k < len(pick) - len(good) for k, some in enumerate(parts) for _ in some[:1]], bool)
        # Each insult also with a letter dropped in.
        cuts = [(w, int(rng.integers(1, len(w))), chr(int(rng.integers(97, 123))))
                for w, bad_word in zip(shown, label) if bad_word and 3 < len(w) < WINDOW]
        shown += [w[:k] + c + w[k:] for w, k, c in cuts]
        label = np.r_[label, np.ones(len(cuts), bool)]
        if not label.any() or label.all():
            break
        share = np.where(label, 0.5 / label.sum(), 0.5 / (~label).sum()) * len(label)
        # Landmarks: half from either side, at random.
        half = LANDMARKS // 2
        marks = np.r_[rng.permutation(np.flatnonzero(label))[:half], rng.permutation(np.flatnonzero(~label))[:half]]
        base, used = spread([shown[k] for k in marks])
        # Triples that no landmark has add nothing to a kernel value.
        kernel = np.concatenate([spread(shown[k:k + 500], used)[0] @ base.T for k in range(0, len(shown), 500)])
        values, vectors = np.linalg.eigh(kernel[marks].astype(np.float64))
        keep = values > 1e-6 * values[-1]
        project = vectors[:, keep] / np.sqrt(values[keep])
        w, bias = fit_svm(kernel @ project, np.where(label, 1.0, -1.0), share)
        weights = np.zeros(PLAIN + HASHED, np.float32)
        weights[used] = base.T @ (project @ w)
        model = ToxicityModel(weights, bias, (1.0, 0.0, 0.0))
        score = model.word_scores(list(names))
    if model is None:
        return UNSURE
    # Platt scaling of each text's two highest scores, each label weighted to its real share.
    ranked = score[flat[np.lexsort((-score[flat], owner))]]
    second = np.where(np.diff(np.r_[starts, len(flat)]) > 1, ranked[np.minimum(starts + 1, len(flat) - 1)], LOWEST)
    x = np.column_stack([ranked[starts], second, np.ones(len(starts))])
    goal = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    real = y.mean() if toxic_share is None else toxic_share
    weight = np.where(y, real / y.mean(), (1 - real) / (1 - y.mean()))
    line = np.array([1.0, 0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3),
                               x.T @ (weight * (goal - p)) - 1e-3 * line)
        line = line + step * min(1.0, 5 / np.abs(step).max())
    return ToxicityModel(model.weights, model.bias, tuple(line.tolist()))


def train_on(documents: DataFrame, labels: DataFrame, max_rows: int = 4000) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` of the ``documents`` (doc_id, text) that have ``labels``
    (doc_id, toxic), half of them toxic if there are as many; which ones depends on a hash of their
    ids alone. Of a repeated id one text counts, and the label 1 if it has both. Probabilities are
    fitted to the share of toxic ones among all labelled documents.

    The ids are chosen first, and only the distinct tokens of the chosen texts leave their tasks."""
    labelled = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                .join(documents.select("doc_id"), "doc_id", "left_semi"))
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = (labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                    .limit(max_rows // 2) for label in (1, 0))
    texts = (documents.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            words = [" ".join(sorted(set(tokens(t or "")))) for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(words, pa.string())],
                                             names=["doc_id", "toxic", "words"])

    rows = texts.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(
        distinct, "doc_id long, toxic int, words string").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return train_on_words([r["words"].split() for r in rows], [r["toxic"] for r in rows],
                          toxic_share=counts.get(1, 0) / max(1, sum(counts.values())))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of whole texts in ``documents`` (doc_id, text; other
    columns are ignored). Null and empty texts, and texts without letters, get the lowest score.
    Repeated rows are scored each; an empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(judge.scores(part.column(1).to_pylist()), pa.float64())],
                names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def filter_documents(documents: DataFrame, model: ToxicityModel, below: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose ``text`` scores under ``below``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for part in slices(batches, at):
            yield part.filter(pa.array(judge.scores(part.column(at).to_pylist()) < below))

    return documents.mapInArrow(keep, documents.schema)


class Judge:
    """Scores texts with a model and remembers the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}
        self.held = 0

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of each text. Words of about ``RUN`` characters are held at a time."""
        out, run, size = [np.zeros(0)], [], 0
        for text in texts:
            run.append(text or "")
            size += len(run[-1])
            if size >= RUN:
                out.append(self.run_scores(run))
                run, size = [], 0
        return np.concatenate([*out, self.run_scores(run)])

    def run_scores(self, texts: list[str]) -> np.ndarray:
        if self.held > MEMORY:
            self.known.clear()
            self.held = 0
        found = [set(tokens(t)) for t in texts]
        new = list(set().union(*found).difference(self.known))
        self.known.update(zip(new, self.model.word_scores(new).tolist()))
        self.held += sum(map(len, new))
        best = [nlargest(2, [*map(self.known.__getitem__, words), LOWEST, LOWEST]) for words in found]
        return self.model.probability(np.array(best).reshape(-1, 2))
