"""Exact tokenizer ids for whole texts, at word-cache speed.

A byte-level BPE splits a text before it merges anything, and never merges across a single
space between two other characters. So a text can be cut there and each piece encoded alone:
the joined ids are those of the whole text. Pieces repeat a lot, so every worker keeps a bounded
memory of pieces it has encoded and asks the tokenizer only for new ones. Plain Latin pieces go
straight to the tokenizer's merge model, all others through the whole tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level split cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of pieces and ids that a worker remembers before it starts afresh, with what Python needs
#: to hold each, and the longest piece worth keeping.
MEMORY, OVERHEAD, LONGEST = 100_000_000, 200, 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer in ``path`` without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it
    is printable in Latin-1, else the next free one from U+0100 on."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(kept)]
    return {b: chr(b) for b in kept} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class PieceIds(dict):
    """Little-endian unsigned 32-bit ids of a piece that follows a single space, found on first
    use. ``lone`` turns false when a piece was asked for whose space isn't a lone one; such pieces
    are never remembered."""

    def __init__(self, path: str):
        import regex

        super().__init__()
        self.held = 0
        self.tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self.tokenize = self.tokenizer.model.tokenize
        self.symbols = byte_symbols()
        self.words = regex.compile(WORDS).findall
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.needs_all = re.compile("|".join(["[^\\x00-\u024f]", *special])).search

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            self.lone = False
            return b""
        if piece.isascii() and piece.isalpha():
            ids = [t.id for t in self.tokenize(self.symbols[32] + piece)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = self.of(" " + piece)
        if len(piece) <= LONGEST:
            self[piece] = found
            self.held += OVERHEAD
        return found

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def of(self, text: str) -> bytes:
        if self.needs_all(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = [t.id for w in self.words(text)
                   for t in self.tokenize(w.encode().decode("latin-1").translate(self.symbols))]
        return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.known = PieceIds(path)
        self.forget = self.known.forget

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text counts as empty."""
        if self.known.held > MEMORY:
            self.known.forget()
        known, text = self.known, text or ""
        known.lone = True
        first, *rest = text.split(" ")
        ids = b"".join(map(known.__getitem__, rest))
        if not known.lone:
            first, *rest = LONE_SPACE.split(text)
            ids = b"".join(map(known.__getitem__, rest))
        return known.of(first) + ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file. Tasks should let it ``forget`` its pieces when they
    end: workers live on, and what follows needs their memory."""
    return TextEncoder(path)
