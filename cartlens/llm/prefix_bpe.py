"""Byte-pair encoding by dynamic programming over the prefixes of a word.

Whatever a word goes on with, the encoding of each of its prefixes ends in one certain token. So it
is enough to store that last token for every prefix: of the vocabulary entries that end there, it
is the one that can follow the last token of what precedes it. Following these back-pointers from
the end gives the ids that merging pair by pair gives.

The entries ending at each position come from an automaton over the whole vocabulary. Two tokens
can stand side by side if no merge would have joined them across their boundary while both were
still being put together (``Pairs``).

Supported are tokenizer files with a byte-level BPE whose words end in a suffix, that lower-case
their input and drop white space.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.staging import slices
from cartlens.llm.tokens import byte_symbols

#: Stands for the word-end suffix inside the automaton; byte-level symbols never use it.
WORD_END = "\ue000"
#: Stands before the first token of a word.
START = -1
#: Pieces a worker remembers before it starts afresh.
MEMORY = 300_000


class Pairs(dict):
    """Whether one token may follow another, found on first use. ``merges`` gives the rank of a
    pair's merge, ``parts`` a token's two halves and the rank of the merge that joins them."""

    def __init__(self, merges: dict[tuple[int, int], int], parts: dict[int, tuple[int, int, int]]):
        super().__init__()
        self.merges, self.parts = merges, parts

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one edge of a token while it is put together, each with the
        rank of the merge that ends it."""
        out, ends = [(token, float("inf"))], self.parts.get(token)
        while ends:
            out.append((ends[side], ends[2]))
            ends = self.parts.get(ends[side])
        return out

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """True if merging leaves the boundary between the two alone. Of equal merges the one
        further left goes first. Every token may follow ``START``."""
        if len(self) > 4 * MEMORY:
            self.clear()
        rank, (left, right) = self.merges.get, pair
        self[pair] = left == START or not any(
            r < a_ends and r <= b_ends
            for a, a_ends in self.edge(left, 1) for b, b_ends in self.edge(right, 0)
            if (r := rank((a, b))) is not None)
        return self[pair]


class PrefixBpe:
    """Encoder for one tokenizer file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        self.strings = {i: s for s, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.cut_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

        ids = {self._marked(s): i for s, i in model["vocab"].items()}
        self.sizes = {i: len(s) for s, i in ids.items()}
        merges, parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (self._marked(s) for s in (pair if isinstance(pair, list) else pair.split(" ")))
            merges[ids[a], ids[b]] = rank
            parts.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.automaton = ahocorasick.Automaton()
        for s, i in ids.items():
            self.automaton.add_word(s, (len(s), i))
        self.automaton.make_automaton()
        self.pairs = Pairs(merges, parts)
        self.known: dict[str, tuple[int, str, str]] = {}
        self.known_words: dict[str, list[int]] = {}

    def _marked(self, s: str) -> str:
        return s[:-len(self.suffix)] + WORD_END if self.suffix and s.endswith(self.suffix) else s

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word (no white space, already normalised)."""
        text = "".join([self.symbols[b] for b in word.encode()])
        if self.suffix:
            text += WORD_END
        last: list[int | None] = [START] + [None] * len(text)
        may_follow = self.pairs
        for end, (size, token) in self.automaton.iter(text):
            if last[end + 1] is None and (before := last[end + 1 - size]) is not None \
                    and may_follow[before, token]:
                last[end + 1] = token
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= self.sizes[last[at]]
        return out[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece of text that white space or the ends of the text surround."""
        out = []
        for k, part in enumerate(self.cut_special(piece) if self.cut_special else [piece]):
            if k % 2:
                out.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            part = part.lower() if part.isascii() else "".join([c.lower() for c in part])
            for word in self.words(part):
                if word not in self.known_words:
                    self.known_words[word] = self.encode_word(word)
                out += self.known_words[word]
        return out

    def look_up(self, text: str) -> list[tuple[int, str, str]]:
        """For each non-empty piece of a text: number of ids, the ids in decimal and the token
        strings, both joined by spaces."""
        if len(self.known) > MEMORY:
            self.known.clear()
            self.known_words.clear()
        cut, known = text.replace("\n", " ").split(" "), self.known
        for piece in {p for p in cut if p not in known}:
            ids = self.encode_piece(piece)
            known[piece] = len(ids), " ".join(map(str, ids)), " ".join([self.strings[i] for i in ids])
        return [found for p in cut if (found := known[p])[0]]


@lru_cache(maxsize=2)
def prefix_bpe(path: str) -> PrefixBpe:
    """One encoder per worker process and file."""
    return PrefixBpe(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts of ``documents`` (doc_id, text; other columns are ignored) and decode the
    ids again: ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by spaces) and ``decoded``.

    Null and empty texts, and texts of white space only, have no ids and decode to the empty text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = prefix_bpe(tokenizer)
        for part in slices(batches, 1):
            counts, ids, decoded = [], [], []
            for text in part.column(1).to_pylist():
                found = bpe.look_up(text or "")
                counts.append(sum([f[0] for f in found]))
                ids.append(" ".join([f[1] for f in found]))
                decoded.append(" ".join([f[2] for f in found]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids string, decoded string")
