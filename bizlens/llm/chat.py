"""Chat transcripts as training text: turn order checked by a state machine, loss flags per segment."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import ship_to_executors


@dataclass(frozen=True)
class Template:
    """How turns are written, and which order of roles is accepted.

    ``marks`` gives the strings before and after the text of each role; a role without an entry is
    written with ``named``, its name between the first two strings. ``learned`` are the roles whose
    text the loss covers. ``turns`` maps a state to the roles allowed next; each role leads to the
    state of its own name, and a conversation may end in the states ``ends``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")})
    named: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<<END>>")
    learned: frozenset[str] = frozenset({"assistant"})
    turns: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    ends: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> list[str]:
        """Strings that a text must not contain as they are, without the spaces around them."""
        return sorted({m.strip() for marks in (*self.marks.values(), self.named) for m in marks}, key=len, reverse=True)


class Formatter:
    """Writes turns by a template and finds them again in the joined text.

    Inside texts a backslash is doubled and one is put after the first character of every control
    string. Control strings hold no backslash, so none survives in an escaped text, and dropping
    each escape gives the text back.
    """

    def __init__(self, template: Template):
        controls = template.controls()
        if any("\\" in c or len(c) < 2 for c in controls):
            raise ValueError("marks take two or more characters and no backslash")
        ends = [after for _, after in template.marks.values()] + list(template.named[1:])
        if any(mark.endswith(mark[:n]) for mark in ends for n in range(1, len(mark))):
            raise ValueError("a mark that ends a text must not end as it begins")
        starts = [before for before, _ in template.marks.values()] + [template.named[0]]
        if any(a.startswith(b) for i, a in enumerate(starts) for j, b in enumerate(starts) if i != j):
            raise ValueError("no mark that starts a turn may begin with another")
        self.template = template
        self._control = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls))
        self._marks = {marks: role for role, marks in template.marks.items()}

    def escape(self, text: str) -> str:
        return self._control.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def write(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Segments (text, loss) of one turn; they join to what a model reads."""
        if role in self.template.marks:
            before, after = self.template.marks[role]
        else:
            start, end, after = self.template.named
            before = start + self.escape(role) + end
        return [(before, False), (self.escape(text), role in self.template.learned), (after, False)]

    def first_turn(self, written: str) -> tuple[str, str, int] | None:
        """Role and text of the turn that ``written`` starts with, and where it ends; None while it is incomplete."""
        for (before, after), role in self._marks.items():
            if written.startswith(before):
                end = written.find(after, len(before))
                return (role, self.unescape(written[len(before):end]), end + len(after)) if end >= 0 else None
        start, middle, after = self.template.named
        if written.startswith(start):
            named = written.find(middle, len(start))
            end = written.find(after, named + len(middle)) if named >= 0 else -1
            if end >= 0:
                return self.unescape(written[len(start):named]), self.unescape(written[named + len(middle):end]), end + len(after)
        return None


class TurnReader:
    """Reads turns from the text of a conversation, which may arrive in pieces cut anywhere."""

    def __init__(self, form: Formatter):
        self.form, self.rest = form, ""

    def feed(self, piece: str) -> Iterator[tuple[str, str]]:
        self.rest += piece
        while found := self.form.first_turn(self.rest):
            self.rest = self.rest[found[2]:]
            yield found[:2]

    def close(self) -> None:
        if self.rest:
            raise ValueError(f"no turn can be read from {self.rest[:80]!r}")


SEGMENTS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
])


def format_turns(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` from 0, ``in_order``, and ``segments`` (text, loss).

    Joined in order of position, the segments of a conversation are its training text. ``in_order``
    is false for a turn whose role may not follow the one before. Turns go by ``turn``, those
    without a number first; equal numbers, repeated rows among them, go by role and text and all
    stay. A null role or text is empty. Rows with a null ``conv_id`` are one conversation. Rows of a
    conversation come back next to each other; they are streamed, so its length needs no memory.
    """
    ship_to_executors(turns.sparkSession)
    form = Formatter(template or Template())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), "", 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state, position = conv, "", 0
                segments = [{"text": t, "loss": loss} for t, loss in form.write(role, text)]
                rows.append({"conv_id": conv, "position": position, "segments": segments,
                             "in_order": role in form.template.turns.get(state, ())})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, schema=SEGMENTS)

    empty = F.lit("")
    return (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"),
                     F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, position long, in_order boolean, segments array<struct<text:string,loss:boolean>>")
    )


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format all conversations and read them back: one row of counts and digests per conversation.

    ``turns_sha256`` covers role and text of every turn, found by its marks in the joined text,
    ``loss_sha256`` all text under the loss mask, unescaped. ``in_order`` tells whether the roles
    follow the template and end where a conversation may end. An empty table gives no rows.
    """
    form = Formatter(template or Template())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row: dict | None = None
        role, reader = "", TurnReader(form)

        def ended() -> dict:
            reader.close()
            return row | {"turns_sha256": row["turns_sha256"].hexdigest(), "loss_sha256": row["loss_sha256"].hexdigest(),
                          "in_order": row["in_order"] and role in form.template.ends}

        for batch in batches:
            done = []
            for conv, position, in_order, segments in zip(*(batch.column(c).to_pylist() for c in SEGMENTS.names)):
                if position == 0:
                    if row:
                        done.append(ended())
                    row = {"conv_id": conv, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                formatted = "".join(s["text"] for s in segments)
                for role, text in reader.feed(formatted):
                    row["turns_sha256"].update(f"{role}\n{text}\n".encode())
                    row["n_turns"] += 1
                learned = "".join(form.unescape(s["text"]) for s in segments if s["loss"])
                row["loss_sha256"].update(learned.encode())
                row["loss_chars"] += len(learned)
                row["formatted_chars"] += len(formatted)
                row["in_order"] &= in_order
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=DIGESTS)
        if row:
            yield pa.RecordBatch.from_pylist([ended()], schema=DIGESTS)

    return format_turns(turns, template).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
