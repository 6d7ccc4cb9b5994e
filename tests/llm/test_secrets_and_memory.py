"""Long secrets keep nothing readable, and encoders give their memory back. All values are made up."""

import random
import string

import pytest

from cartlens.llm import pseudonyms, tokens

KEY = b"made up for this test"


def longest_kept(a, b):
    """Length of the longest run of characters that stays in place."""
    best = run = 0
    for x, y in zip(a, b):
        run = run + 1 if x == y else 0
        best = max(best, run)
    return best


@pytest.mark.parametrize("size", [10, 63, 64, 65, 400, 1000, 5000])
def test_secrets_of_any_length_are_hidden(size):
    rng = random.Random(size)
    given = "".join(rng.choices(string.ascii_letters + string.digits, k=size))
    text, kinds = pseudonyms.pseudonymize(f"token={given} ends", KEY)
    found = text[len("token="):-len(" ends")]
    assert kinds == ["secret"] and len(found) == size
    assert longest_kept(given, found) <= 4
    assert sum(a == b for a, b in zip(given, found)) <= max(3, size / 15)
    kind = lambda t: [(c.isdigit(), c.islower(), c.isupper()) for c in t]
    assert kind(found) == kind(given)
    # One changed character changes all the rest, wherever it stands.
    for at in (0, size - 1):
        other = given[:at] + ("a" if given[at] != "a" else "b") + given[at + 1:]
        if kind(other) == kind(given):
            near = pseudonyms.permute_characters(other, KEY, "secret")
            assert sum(a == b for a, b in zip(near, found)) <= max(3, size / 15)


def test_blocks_stay_a_permutation(monkeypatch):
    monkeypatch.setattr(pseudonyms, "BLOCK", 1)
    values = [f"{a}{b}{c}" for a in "0123456789" for b in "0123456789" for c in "0123456789"]
    assert sorted(pseudonyms.permute_characters(v, KEY, "x") for v in values) == values


def test_encoders_forget_and_keep_no_long_pieces():
    encoder = tokens.TextEncoder(tokens.tokenizer_file("byte_bpe_50k.json"))
    text = "some short words and " + "x" * 5000 + " end"
    before = encoder.encode(text)
    assert encoder.known and max(map(len, encoder.known)) <= tokens.LONGEST
    encoder.forget()
    assert not encoder.known and encoder.encode(text) == before
