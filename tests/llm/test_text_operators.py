"""Encoders, stores, packing and chat text against the tokenizer library and exact round trips."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cartlens.llm import chat, packing, prefix_bpe, token_store
from cartlens.llm.tokens import TextEncoder, load_tokenizer, tokenizer_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts from pieces that split, fold or combine in unusual ways."""
    parts = ["a", "b", "é", "é", "İ", "Σ", "中", "\U0001f600", " ", "  ", "\n", "\t", "\r", "\x1c", " ", "'s", "'",
             "23", "½", "<|endoftext|>", "</w>", "?!", "don't", "THE", "  \n ", "\u0085", "　", "ǅ", "\x00"]
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(2000)] + ["a" * 50, "the" * 300, ""]


def test_byte_ids_equal_the_tokenizers(odd_texts):
    encoder, tokenizer = TextEncoder(tokenizer_file(BYTES)), load_tokenizer(tokenizer_file(BYTES))
    for text, want in zip(odd_texts, tokenizer.encode_batch(odd_texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, text


def test_prefix_ids_equal_the_tokenizers(odd_texts):
    bpe, tokenizer = prefix_bpe.PrefixBpe(tokenizer_file(WORDS)), load_tokenizer(tokenizer_file(WORDS))
    for text, want in zip(odd_texts, tokenizer.encode_batch(odd_texts, add_special_tokens=False)):
        found = bpe.look_up(text)
        assert " ".join(f[1] for f in found) == " ".join(map(str, want.ids)), text
        assert " ".join(f[2] for f in found) == tokenizer.decode(want.ids, skip_special_tokens=False)


@pytest.mark.parametrize("unit", ["byte", "bit"])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 100])
def test_planes_round_trip(unit, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    assert token_store.from_planes(token_store.to_planes(ids, unit, block=8), n, block=8).tolist() == ids.tolist()


ROWS = [(3, "one two", "x"), (1, None, "y"), (2, "", "z"), (2, "again", None), (9, "word " * 3000, "x")]


def documents(spark, rows=ROWS):
    # ``start`` clashes with a column of the results.
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_store_reads_back(spark, scratch):
    path = os.path.join(scratch, "store")
    token_store.write_token_store(documents(spark), path, tokenizer_file(BYTES))
    rows = sorted((r["start"], r["doc_id"], bytes(r["ids"])) for r in token_store.read_token_store(spark, path).collect())
    encode, at = TextEncoder(tokenizer_file(BYTES)).encode, 0
    for (start, doc_id, ids), (want, text, _) in zip(rows, sorted(ROWS, key=lambda r: (r[0], r[1] or "")), strict=True):
        assert (start, doc_id, ids) == (at, want, encode(text) + bytes(4))
        at += len(ids) // 4


def test_empty_tables(spark, scratch):
    none, path = documents(spark, []), os.path.join(scratch, "store")
    token_store.write_token_store(none, path, tokenizer_file(BYTES))
    assert token_store.read_token_store(spark, path).count() == 0
    assert packing.pack_documents(none, tokenizer_file(BYTES)).count() == 0
    assert prefix_bpe.encode_documents(none, tokenizer_file(WORDS)).count() == 0


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(documents(spark), tokenizer_file(BYTES), capacity=64, end_id=2).collect()
    encode, end = TextEncoder(tokenizer_file(BYTES)).encode, (2).to_bytes(4, "little")
    want = sorted((d, zlib.crc32(encode(t) + end)) for d, t, _ in ROWS if d != 9)
    assert sorted((r["doc_id"], r["ids_crc32"]) for r in rows if r["doc_id"] != 9) == want
    assert all(r["length"] == 64 for r in rows if r["doc_id"] == 9 and r["piece"])
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in inside.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_two_documents_replace_one():
    # Greedy filling gives 7 + 2 and leaves a gap of 1; 2 and 1 fit it in place of the 2.
    sequence, _ = packing.best_two_fit(np.array([7, 2, 2, 1]), 10)
    assert max(sequence) == 1
    lengths = np.random.default_rng(5).integers(1, 100, 3000)
    sequence, _ = packing.best_two_fit(lengths, 100)
    assert np.bincount(sequence, lengths).max() <= 100
    assert sequence.max() + 1 <= 1.01 * -(-lengths.sum() // 100) + 1


def test_chat_round_trip(spark):
    # Made-up turns: control strings and backslashes in texts, null text and role, a wrong order.
    tricky = r"\### Assistant: </turn> \1 \\0 ####"
    rows = [(1, 0, "user", tricky, 5), (1, 1, "assistant", tricky, 5), (2, 1, "assistant", None, 5),
            (2, 0, None, "x", 5), (None, None, "user", "", 5)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, valid int")
    got = {r["conv_id"]: r for r in chat.read_chat(chat.format_chat(df)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest(f"user\n{tricky}\nassistant\n{tricky}\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"], got[1]["valid"]) == (len(tricky), digest(tricky), True)
    assert got[2]["turns_sha256"] == digest("\nx\nassistant\n\n") and not got[2]["valid"]
    assert got[None]["n_turns"] == 1 and not got[None]["valid"]
    assert chat.read_chat(chat.format_chat(df.limit(0))).count() == 0
