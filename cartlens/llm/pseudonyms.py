"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass their checks (card and account check digits, address ranges, real
calendar days) are replaced by others of the same format that pass them too. The replacement is a
permutation keyed with a secret: a Feistel network over the values of one format, walked on until
the result is valid again. So equal values get equal pseudonyms in every document, different ones
stay different, and nobody without the key can go back. Letters and digits of e-mail names and
secrets are permuted within their kind in the same way.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Characters permuted as one value. Half of that takes under 200 bits, so that a digest of 512 bits
#: covers it evenly.
BLOCK = 64
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed permutation of 0..size-1: a Feistel network over the next square of two equal
    halves, walked until it is back in range."""
    half = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for k in range(ROUNDS):
            mixed = hashlib.blake2b(f"{format_name}|{size}|{k}|{right}".encode(), key=key, digest_size=64).digest()
            left, right = right, (left + int.from_bytes(mixed, "little")) % half
        value = left * half + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, format_name: str) -> str:
    """Replace digits by digits and ASCII letters by letters of their case; other characters stay.

    A longer text is taken in blocks that are permuted twice, forwards and backwards. Each block
    also depends on those before it, so every character decides about all others."""
    blocks = [text[k:k + BLOCK] for k in range(0, len(text), BLOCK)]
    if len(blocks) == 1:
        return permute_block(text, key, format_name)
    for step in (1, -1):
        seen = hashlib.blake2b(f"{format_name}|{len(text)}|{step}".encode(), key=key)
        for k in range(len(blocks))[::step]:
            blocks[k] = permute_block(blocks[k], key, f"{format_name}|{seen.hexdigest()}")
            seen.update(blocks[k].encode())
    return "".join(blocks)


def permute_block(text: str, key: bytes, format_name: str) -> str:
    """Permute up to ``BLOCK`` characters as one value."""
    kinds = [next((a for a in (DIGITS, LOWER, LOWER.upper()) if c in a), c) for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        value, size = value * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return text
    pattern = re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))
    value, out = permute(value, size, key, f"{format_name}|{pattern}"), []
    for kind in reversed(kinds):
        value, k = divmod(value, len(kind))
        out.append(kind[k])
    return "".join(reversed(out))


def with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def luhn(digits: str) -> int:
    """Check sum of a card number; 0 if it is valid."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn(digits) or len(set(digits)) == 1:
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}}"
    return with_digits(text, body + str(-luhn(body + "0") % 10))


def account(text: str, key: bytes) -> str | None:
    """International account numbers: country kept, check digits computed anew."""
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_characters(plain[4:], key, "account")
    new = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return re.sub(r"\S", lambda _: next(new), text)


#: All network masks, 128.0.0.0 to 255.255.255.255.
MASKS = {(1 << 32) - (1 << k) for k in range(32)}


def address(text: str, key: bytes) -> str | None:
    """IPv4 addresses; those of the machine itself (0.x and 127.x), and masks, stay."""
    parts = [int(p) for p in text.split(".")]
    usable = lambda v: v >> 24 not in (0, 127) and v not in MASKS
    if max(parts) > 255 or not usable(value := int.from_bytes(bytes(parts), "big")):
        return None
    while True:
        value = permute(value, 1 << 32, key, "address")
        if usable(value):
            return ".".join(map(str, value.to_bytes(4, "big")))


def phone(text: str, key: bytes) -> str | None:
    """Country code and length stay; area codes and exchanges start with 2 to 9 where they must."""
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    lead = 1 if digits[0] == "1" and len(digits) == 11 else 2 if text.lstrip().startswith("+") else 0
    rest = digits[lead:]
    valid = lambda d: len(d) != 10 or d[0] not in "01" and d[3] not in "01"
    was_valid = valid(rest)
    while True:
        rest = f"{permute(int(rest), 10 ** len(rest), key, 'phone'):0{len(rest)}}"
        if valid(rest) or not was_valid:
            return with_digits(text, digits[:lead] + rest)


def social_security(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    if not valid(digits):
        return None
    while True:
        digits = f"{permute(int(digits), 10 ** 9, key, 'social'):09}"
        if valid(digits):
            return with_digits(text, digits)


FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


def date(text: str, key: bytes) -> str | None:
    """Days from 1900 to 2099 in ISO order, or day or month first; the order is kept."""
    parts = re.split(r"\D", text)
    orders = ["Ymd"] if len(parts[0]) == 4 else ["dmY", "mdY"]
    for order in orders:
        found = dict(zip(order, map(int, parts)))
        try:
            day = datetime.date(found["Y"], found["m"], found["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        while True:
            day = permute(day, DAYS, key, f"date{order}")
            new = datetime.date.fromordinal(day + FIRST_DAY)
            # A day that reads either way could not be told from its twin.
            if order == "Ymd" or (new.day > 12) == (max(found["d"], found["m"]) > 12):
                return with_digits(text, "".join(f"{getattr(new, n):0{w}}" for n, w in (
                    {"Y": ("year", 4), "m": ("month", 2), "d": ("day", 2)}[c] for c in order)))
    return None


def email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    labels = host.split(".")
    return f"{permute_characters(name, key, 'email')}@" + ".".join(
        [permute_characters(p, key, "host") for p in labels[:-1]] + labels[-1:])


def secret(text: str, key: bytes) -> str:
    return permute_characters(text, key, "secret")


IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"

#: What to look for, in this order where two start at the same place. Only the group named like
#: the kind is replaced.
KINDS = {
    "email": (r"(?P<email>[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", email),
    "secret": (r"(?i:\b(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?)"
               r"(?P<secret>[A-Za-z0-9_+/=.-]{6,})", secret),
    "access_key": (r"\b(?:AKIA|ASIA)(?P<access_key>[A-Z0-9]{16})\b", secret),
    "account": (r"\b(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b", account),
    "date": (r"(?<![\d./-])(?P<date>\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}([./-])\d{2}\2\d{4})(?![\d/-])", date),
    "address": (rf"(?<![\d.])(?P<address>{IPV4})", address),
    "social_security": (r"(?<![\d-])(?P<social_security>\d{3}-\d{2}-\d{4})(?![\d-])", social_security),
    "card": (r"(?<![\d-])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])", card),
    # An address may follow a phone number and is no part of it.
    "phone": (r"(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}"
              rf"(?:(?! {IPV4})[ .-]?\d{{2,4}}){{1,4}}"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", phone),
}


@lru_cache(maxsize=1)
def finder() -> re.Pattern:
    # Group numbers differ in the joined pattern, so the date's separator gets a name.
    parts = [p.replace(r"([./-])", r"(?P<mark>[./-])").replace(r"\2", "(?P=mark)") for p, _ in KINDS.values()]
    return re.compile("|".join(parts))


#: Everything above holds a digit, an @, or a word that announces a secret.
MAYBE = re.compile(r"[\d@]|(?i:pass|pwd|secret|token|key)")


def pseudonymize(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds replaced in order. Values that fail their kind's
    check stay, as do those without a letter or digit to change."""
    if not MAYBE.search(text):
        return text, []
    out, at, kinds = [], 0, []
    for m in finder().finditer(text):
        kind = next(k for k in KINDS if m[k] is not None)
        if (new := KINDS[kind][1](m[kind], key)) is not None:
            out += [text[at:m.start(kind)], new]
            at = m.end(kind)
            kinds.append(kind)
    return "".join([*out, text[at:]]), kinds


def pseudonymize_documents(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace personal data in whole texts. All columns stay, ``text_column`` with its new text;
    an added ``pii_kinds`` lists what was replaced, in order (a column of that name is replaced).

    Null texts stay null, with no kinds. Repeated rows are treated alike; an empty table gives no
    rows. ``key`` must be secret and up to 64 bytes long; the same key gives the same pseudonyms.
    """
    documents = documents.drop("pii_kinds")

    @F.pandas_udf("struct<text string, kinds array<string>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        found = [(None, []) if t is None else pseudonymize(t, key) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in found], "kinds": [k for _, k in found]})

    return (documents.withColumn("pii_kinds", replace(F.col(f"`{text_column}`")))
            .withColumn(text_column, F.col("pii_kinds.text")).withColumn("pii_kinds", F.col("pii_kinds.kinds")))
