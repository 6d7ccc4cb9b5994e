"""Chat formatting: conversations to training text with a loss mask.

A ``Template`` declares, as data, what stands around each role's text, which roles are trained on
and which role may follow which. A finite-state machine walks the turns in order: its state is the
last accepted role, a turn with no transition from it is an error, and the walk goes on from the
offending role. Text is emitted in segments, each inside or outside the loss mask, so a trainer can
tokenize segment by segment.

Control strings that occur inside a text are escaped, and ``read_chat`` undoes that exactly.

Turns of a conversation arrive in order and are handled one at a time, so a conversation of any
length needs the memory of a few turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import slices

START = ""


@dataclass(frozen=True)
class Template:
    """``{role}`` in ``head`` is the role's title from ``titles``, or the role itself.
    ``follows`` maps each state (a role, or "" at the start) to the roles it may lead to;
    ``final`` are the states a conversation may end in."""

    head: str = "### {role}: "
    tail: str = " </turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    titles: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    final: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        if any("\\" in c or not c for c in self.controls) or len(self.controls) > 9:
            raise ValueError("up to nine control strings, none empty or with a backslash")

    def escape(self, text: str) -> str:
        r"""A backslash becomes ``\0``, the k-th control string ``\k``: no control string is left,
        and every backslash in the result starts such a code."""
        text = text.replace("\\", "\\0")
        for k, control in enumerate(self.controls, 1):
            text = text.replace(control, f"\\{k}")
        return text

    def unescape(self, text: str) -> str:
        if "\\" not in text:
            return text
        return re.sub(r"\\(\d)", lambda m: ("\\", *self.controls)[int(m[1])], text)


SEGMENTS = ("conv_id long, turn long, part int, role string, segment string, in_loss boolean, "
            "valid boolean")


def format_chat(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Text segments of all ``conversations`` (conv_id, turn, role, text; other columns are
    ignored), in order within each partition and conversation.

    Each turn gives three segments: its head, its text and its tail (``part`` 0 to 2). ``valid``
    is false from a turn that breaks the order on. Null texts and null roles count as empty; turns
    with equal or null numbers are ordered by role and text, nulls first. All rows with a null
    conv_id are one conversation. An empty table gives no rows.
    """
    columns = ["conv_id", "turn", "role", "text"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = walk  # no conversation yet
        state, valid = START, True
        for part in slices(batches, 3):
            rows = []
            for conv, turn, role, text in zip(*(part.column(k).to_pylist() for k in range(4))):
                role, text = role or "", text or ""
                if conv != current:
                    current, state, valid = conv, START, True
                valid = valid and role in template.follows.get(state, ())
                state = role
                title = template.escape(template.titles.get(role, role))
                rows += [(conv, turn, 0, role, template.head.format(role=title), False, valid),
                         (conv, turn, 1, role, template.escape(text), role in template.trained, valid),
                         (conv, turn, 2, role, template.tail, False, valid)]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)],
                names=["conv_id", "turn", "part", "role", "segment", "in_loss", "valid"])

    return (conversations.select(*columns)
            .withColumn("conv_id", F.col("conv_id").cast("long")).withColumn("turn", F.col("turn").cast("long"))
            .repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(walk, SEGMENTS))


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


def read_chat(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back, one row each, from nothing but their segments' text and
    loss flags: digests of all turns (role, line feed, text, line feed) and of the text under the
    loss mask, both unescaped, and whether turn order and ending are valid.

    Takes the output of ``format_chat`` as it is, without another shuffle.
    """
    before, after = template.head.split("{role}")
    roles = {title: role for role, title in template.titles.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = read
        turn = ""

        def result() -> pa.RecordBatch:
            values = (current, turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), chars,
                      valid and role in template.final)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                       "formatted_chars", "valid"])

        for part in slices(batches, 1):
            for conv, segment, in_loss, ok in zip(*(part.column(k).to_pylist() for k in range(4))):
                if conv != current:
                    if current is not read:
                        yield result()
                    current, turns, loss_chars, chars, turn, role = conv, 0, 0, 0, "", ""
                    all_text, loss_text = hashlib.sha256(), hashlib.sha256()
                valid = ok
                chars += len(segment)
                turn += segment
                if in_loss:
                    text = template.unescape(segment)
                    loss_chars += len(text)
                    loss_text.update(text.encode())
                if segment == template.tail:
                    title, text = turn[len(before):-len(template.tail)].split(after, 1)
                    title = template.unescape(title)
                    role = roles.get(title, title)
                    all_text.update(f"{role}\n{template.unescape(text)}\n".encode())
                    turns, turn = turns + 1, ""
        if current is not read:
            yield result()

    return segments.select("conv_id", "segment", "in_loss", "valid").mapInArrow(read, SUMMARY)
