"""Neighbour votes, token alignment and hard negatives against plain versions. All texts are made up."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import neighbour_vote, queries, token_alignment, zone_search
from cartlens.llm.tokens import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


# Quality votes

def noisy(k):
    return " ".join(f"word{k * 7 % 13 + j}&&& more{j}$$$" for j in range(20 + k % 5))


def clean(k):
    return " ".join(f"Plain word{k * 5 % 11 + j}, and the rest." for j in range(20 + k % 5))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(k, clean(k) if k % 3 else noisy(k), "x") for k in range(90)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "\n \t", "x"), (1003, noisy(1) * 3000, "x"), (3, noisy(3), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), "y") for k in range(60)] + [(61, None, "y"), (5000, 1, "y")],
                                   "doc_id long, quality int, text string")
    return docs, labels


def test_votes_tell_unseen_texts_apart(spark, labelled):
    docs, labels = labelled
    model = neighbour_vote.fit_on(docs, labels, "quality")
    rows = neighbour_vote.score_documents(docs, model).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == docs.count() and all(0 <= s <= 1 for s in score.values())
    assert all((score[k] >= 0.3) == (k % 3 > 0) for k in range(60, 90))
    assert score[1003] < 0.3 and score[1000] == score[1001] == score[1002] == pytest.approx(40 / 60)


def test_votes_equal_a_plain_vote(labelled, spark):
    docs, labels = labelled
    model = neighbour_vote.fit_on(docs, labels, "quality", max_rows=50)
    counts = neighbour_vote.term_counts([clean(70), noisy(71)], neighbour_vote.Terms())
    for x, got in zip(model.reduce(counts), model.score(counts)):
        near = sorted(((float(x @ v), y) for v, y in zip(model.vectors, model.labels)), reverse=True)
        last = near[neighbour_vote.NEIGHBOURS - 1][0] - 1e-6
        votes = [(c ** neighbour_vote.SHARPNESS, y) for c, y in near if c >= last]
        assert got == pytest.approx(sum(w * y for w, y in votes) / sum(w for w, _ in votes), abs=1e-3)


def test_votes_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    nothing = neighbour_vote.fit_on(docs, labels.limit(0), "quality")
    assert {r["score"] for r in neighbour_vote.score_documents(docs, nothing).collect()} == {0.5}
    assert neighbour_vote.score_documents(docs.limit(0), neighbour_vote.fit_on(docs.limit(0), labels, "quality")).count() == 0


def test_held_out_quality(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scored = queries.quality_scores(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").dropna()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert all(r["held_out"] for r in rows) and len(rows) > 30
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows)


# Token alignment

@pytest.mark.parametrize("steps", [1, 2, 5, 64])
def test_merge_path_finds_all_shared_ends(steps):
    rng = np.random.default_rng(steps)
    for _ in range(200):
        a, b = (np.flatnonzero(rng.random(60) < share) for share in rng.random(2))
        in_a, in_b = token_alignment.shared_ends(a, b, steps)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def plain_alignment(texts):
    """One text at a time, one link at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(tokenizer_file(A)), SentencePieceProcessor(model_file=tokenizer_file(B))
    a_model.encode_special_tokens = True
    a_texts, _ = token_alignment.byte_encoding(tokenizer_file(A))[1], None
    out, counts = [], Counter()
    for text in texts:
        groups = []
        if text:
            sides = []
            for ids, size in ((a_model.encode(" " + text, add_special_tokens=False).ids, lambda k: a_texts[k]),
                              (b_model.encode(text), lambda k: bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k)
                               else b_model.id_to_piece(k).replace("▁", " ").encode())):
                at, ends = b"", []
                for k in ids:
                    at += size(k)
                    ends.append((len(at), k))
                sides.append((at, ends))
            if sides[0][0] == sides[1][0] == (" " + text).encode():
                cuts = sorted({e for e, _ in sides[0][1]} & {e for e, _ in sides[1][1]})
                groups = [[[k for e, k in ends if low < e <= high] for _, ends in sides] for low, high in zip([0, *cuts], cuts)]
        links = [(a, b) for left, right in groups for a in left for b in right]
        counts.update(set(links))
        out.append((groups, links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    name = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links),
             sha256(name(g).encode()).hexdigest() if g else "", sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links)) for g, links in out]


TEXTS = ["a", "a", "", None, " ", "two  spaces and\n\na tab\t.", " leads and trails ", "<|endoftext|> <s> </s> <0x41>",
         "a ▁ mark that one side reads as a space", "Straße, naïve, 漢字 漢字 🙂🙂", "x" * 300, "aéb" * 40 + " " + "é" * 50,
         "The cat sat. The dog sat too.", "The cat sat. The dog sat too.", "\x00 \x1c a\x1f", "." * 90 + "  " + "-=" * 50]


@pytest.mark.parametrize("broadcast", [10 ** 6, 0])
def test_alignment_equals_a_plain_one(spark, monkeypatch, broadcast):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_best int").repartition(3)
    rows = token_alignment.align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B), broadcast).collect()
    got = [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"))
           for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert got == plain_alignment(TEXTS)


def test_links_in_many_parts(monkeypatch):
    encoder = token_alignment.PairEncoder(tokenizer_file(A), tokenizer_file(B))
    found = token_alignment.Alignment(encoder.encode(TEXTS), encoder.a_sizes, encoder.b_sizes)
    collect = lambda: [x for owner, pairs in found.links() for x in zip(owner.tolist(), pairs.tolist())]
    whole = collect()
    monkeypatch.setattr(token_alignment, "LINKS", 3)
    assert collect() == whole and len(whole) == (found.a_in * found.b_in).sum()


def test_alignment_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, tokenizer_file(A), tokenizer_file(B)).count() == 0


# Hard negatives

def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = zone_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, anchors):
    good = [(i, np.floor(np.array(v, float) * 256), l) for i, v, l in rows
            if i is not None and l is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor in anchors:
        own = next(((v, l) for i, v, l in good if i == anchor), None)
        if own is None:
            continue
        scored = [(-int(own[0] @ v), i, l == own[1]) for i, v, l in good if i != anchor and len(v) == len(own[0])]
        for score, positive, _ in sorted(s for s in scored if s[2])[:5]:
            fit = sorted(s for s in scored if not s[2] and -50 * score <= -100 * s[0] <= -95 * score)[:3]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(zone_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(zone_search, "ASKED", 4)
    monkeypatch.setattr(zone_search, "ZONES", 5)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    rows = [(int(k), (centres[k % 6] + rng.standard_normal(8) * 0.7).round(2).tolist(), int(k * 7 % 3)) for k in range(400)]
    rows += [(1000 + k, rows[k][1], 2 - rows[k][2]) for k in range(30)]  # ties
    rows += [(2000, None, 1), (2001, [], 1), (2002, [float("nan")] * 8, 1), (2003, [None] * 8, 1), (2004, rows[0][1], None),
             (None, rows[0][1], 1), (2005, [1.0, 2.0], 1), (2006, [0.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    anchors = [*range(0, 400, 20), 2000, 2004, 2005, 2006, 9999]
    got = zone_search.hard_negatives(table.repartition(5), spark.createDataFrame([(a,) for a in [*anchors, 0]], "vec_id long"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, anchors)
    assert zone_search.hard_negatives(table.limit(0), table).count() == 0


def test_hard_negatives_of_the_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = [(r["vec_id"], r["embedding"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"])
            for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.col("label").isNotNull()).collect()]
    got = queries.mined_hard_negatives(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, [r[0] for r in rows if r[0] % 50 == 0])
