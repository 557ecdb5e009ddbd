"""Repairs the order of speakers in conversations: a system turn may come first, then user and assistant alternate.

``find_repairs`` reads each conversation once in the order of its turns and writes it down as one letter per turn; the
cheapest edits of all conversations in a batch come from a grammar that they share (see ``role_grammar``).
``apply_repairs`` then streams the turns past their conversation's audit. Neither holds a conversation's texts in memory;
its letters and its audit, one byte for each turn, are all that grows with its length.

The order of turns with equal numbers is by role and text, those without a number come first. A missing role or text counts
as one space. Turns without ``conv_id`` form one conversation. Repeated rows are duplicates. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import role_grammar as rg
from pitchside.llm.store import Workspace

SPACES, STOPS = " \t\n\x0b\x0c\r", ".!?"
BATCH_TURNS, BATCH_CONVERSATIONS = 1 << 20, 20_000
LEGAL = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _fault(text: str, seen: bool) -> int:
    words = text.rstrip(SPACES)
    return 1 if not words else 2 if seen else 0 if words[-1] in STOPS else 3


def _reports(conversations: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    repaired = rg.repairs(letters for _, letters, _ in conversations)
    ids, columns, audits = [], [[] for _ in COUNTS], []
    for conv_id, letters, gaps in conversations:
        symbols = [ord(c) - ord("A") for c in letters]
        faults = [s % len(rg.FAULTS) for s in symbols]
        roles = "".join(rg.ROLES[s // len(rg.FAULTS)] for s in symbols)
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        cost, audit = repaired[letters]
        ids.append(conv_id)
        audits.append(audit)
        for column, value in zip(columns, (gaps, *(faults.count(f) for f in (1, 2, 3)), illegal, cost)):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array(c, pa.int64()) for c in columns), pa.array(audits)], ["conv_id", *COUNTS, "audit"])


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, waiting, kind = [], 0, None
    current, letters, last, lowest, numbers = (), bytearray(), None, None, 0
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, turn, role, text, seen in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "seen"))):
            if current != (conv_id,):
                if current:
                    done.append((*current, letters.decode(), last[0] - lowest + 1 - numbers if numbers else 0))
                    waiting += len(letters)
                if waiting > BATCH_TURNS or len(done) >= BATCH_CONVERSATIONS:
                    yield _reports(done, kind)
                    done, waiting = [], 0
                current, letters, last, lowest, numbers = (conv_id,), bytearray(), None, None, 0
            if turn is not None and (last is None or last[0] != turn):
                lowest, numbers = turn if lowest is None else lowest, numbers + 1
            fault = _fault(text, seen or last == (turn, role, text))
            letters += rg.turn_symbol(rg.ROLES.index(role[:1]) if role[:1] in ("s", "u", "a") else 3, fault).encode()
            last = turn, role, text
    if current:
        done.append((*current, letters.decode(), last[0] - lowest + 1 - numbers if numbers else 0))
        yield _reports(done, kind)


def ordered_turns(space: Workspace, turns: DataFrame) -> DataFrame:
    """The turns as they are read here, with ``seen``: whether an earlier turn number has the same role and text."""
    missing = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), missing("role"), missing("text"))
    rows = rows.withColumns({"_text": F.md5("text"), "_at": F.struct(F.col("turn").isNotNull(), "turn")})
    first = rows.groupBy(F.col("conv_id").alias("_c"), F.col("role").alias("_r"), F.col("_text").alias("_t")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last")
    ).where("_first < _last")
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("role") == F.col("_r")) & (F.col("_text") == F.col("_t"))
    seen = F.coalesce(F.col("_at") > F.col("_first"), F.lit(False))
    return space.saved(rows.join(first, same, "left").select("conv_id", "turn", "role", "text", seen.alias("seen")))


def find_repairs(ordered: DataFrame) -> DataFrame:
    """Of each conversation its number of missing turn numbers, blank, duplicate and truncated turns and wrong changes of
    speaker, and the cost and record (``audit``) of its cheapest repair."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(
        _found, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {counts}, audit string"
    )


class _Editor:
    """Applies an audit to the turns of one conversation, one after the other."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.audit, self.at, self.next, self.place = conv_id, audit, 0, "user", 0

    def _row(self, edit: str, role: str, text: str) -> tuple:
        self.next = "assistant" if role[0] == "u" else "user"
        self.place += 1
        return self.conv_id, self.place - 1, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == rg.INSERT:
            self.at += 1
            yield self._row(rg.INSERT, self.next, "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != rg.DELETE:
            yield self._row(edit, role if edit == rg.KEEP else self.next, text)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor, kind = None, None
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (kind, pa.int64(), pa.string(), pa.string(), pa.string()))],
        ["conv_id", "place", "edit", "role", "text"],
    )
    for batch in batches:
        kind, rows = batch.schema.field("conv_id").type, []
        for conv_id, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if audit is not None:
                rows += editor.inserted() if editor else ()
                editor = _Editor(conv_id, audit)
            else:
                rows += editor.turn(role, text)
        if rows:
            yield pack(rows)
    if editor and (rows := [*editor.inserted()]):
        yield pack(rows)


def apply_repairs(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, edit, role, text``. A conversation's rows are neighbours, in order."""
    turns = ordered.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    none = F.lit(None).cast("string")
    audits = found.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"), "audit")
    order = ["conv_id", "part", F.col("turn").asc_nulls_first(), "role", "text"]
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return turns.unionByName(audits).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _edited, f"conv_id {kind}, place long, edit string, role string, text string"
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, current, kind = None, None, None
    pack = lambda done: pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                digest, current = hashlib.sha256(), conv_id
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pack(done)
    if digest:
        yield pack([(current, digest.hexdigest())])


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``apply_repairs``, written as ``role:text`` lines. It reads the turns as they come, so
    nothing may move them in between."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
