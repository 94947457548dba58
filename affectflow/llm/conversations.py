"""Repairs the structure of conversations: an optional system turn, then user and assistant in turn.

The turns of a conversation are aligned to every feasible length of that role pattern by edit
distance; the cheapest edits win.  Long conversations are aligned in segments, for every role that
may stand before a segment and at its end, and the segments are then joined pairwise.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from affectflow.llm.staging import joined_lookup, numbered_by, staged
from affectflow.llm.textarrays import SLICE_BYTES

# Turns aligned at once, and segments joined at once.
SEGMENT = 64

INSERT, RENAME, DELETE, TRUNCATED = 2, 2, 3, 1
OTHER = {"u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What stands before the first turn; otherwise the initial of the last role.
START = "-"

_FAR = 1 << 60
_TURN_FIELDS = [StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())]


def _suffix_costs(codes: str, last: str) -> list[dict[int, int]]:
    """``costs[i][r]``: the least cost of turning the rows from ``i`` on into ``r`` alternating roles that
    end in ``last``.  Only cells that can be as cheap as simply renaming the rows are filled."""
    live = [c for c in codes if c != "x"]
    renamed = min(sum(c.lower() != w for c, w in zip(live, pattern * len(live))) for pattern in ("ua", "au"))
    # Beyond the required deletions: renaming, truncated rows, and one inserted turn at either end.
    bound = RENAME * renamed + TRUNCATED * sum(c.isupper() for c in live) + 2 * INSERT
    costs = [{r: INSERT * r for r in range(bound // INSERT + 1)}]
    left = 0
    for code in reversed(codes):
        below, row = costs[-1], {}
        left += code != "x"
        for r in range(max(0, left - bound // DELETE), left + bound // INSERT + 1):
            best = min(below.get(r, _FAR) + DELETE, row.get(r - 1, _FAR) + INSERT)
            if code != "x" and r:
                role = last if r % 2 else OTHER[last]
                best = min(best, below.get(r - 1, _FAR) + _kept(code, role))
            row[r] = best
        costs.append(row)
    return costs[::-1]


def _kept(code: str, role: str) -> int:
    return RENAME * (code.lower() != role) + TRUNCATED * code.isupper()


def _traced(codes: str, costs: list[dict[int, int]], last: str, i: int, r: int) -> str:
    """The first in order of the cheapest edits from a cell: their initials differ, so the first one decides."""
    edits = []
    while i < len(codes) or r:
        cost = costs[i][r]
        if i < len(codes) and costs[i + 1].get(r, _FAR) + DELETE == cost:
            edits.append("D")
            i += 1
        elif r and costs[i].get(r - 1, _FAR) + INSERT == cost:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if codes[i].lower() == (last if r % 2 else OTHER[last]) else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


@lru_cache(1 << 16)
def aligned(codes: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a run of turns, with their cost, by the roles before it and at its end.

    ``codes`` has a letter for each turn: ``x`` must go, ``s``, ``u``, ``a`` are the known roles and
    ``o`` any other one; a capital marks a truncated text.  Keys are two letters such as ``-a``: the
    state before (``-`` at the start of the conversation) and after.
    """
    n = len(codes)
    # Without any turn left, the state stays.
    found = {state * 2: (DELETE * n, "D" * n) for state in (START, "s")}
    system = [i for i, c in enumerate(codes) if c in "sS"]
    if system:
        found[START + "s"] = min((DELETE * (n - 1) + TRUNCATED * (codes[i] == "S"), "D" * i + "K" + "D" * (n - 1 - i))
                                 for i in system)
    for last in "ua":
        costs = _suffix_costs(codes, last)
        for before in (START, "s", "u", "a"):
            first = OTHER.get(before, "u")
            lengths = [r for r in costs[0] if (r % 2 == 1) == (first == last) and (r or before == last)]
            least = min((costs[0][r] for r in lengths), default=_FAR)
            options = [(least, _traced(codes, costs, last, 0, r)) for r in lengths if costs[0][r] == least < _FAR]
            if before == START:
                kept = [(DELETE * i + TRUNCATED * (codes[i] == "S") + cost, i, r) for i in system
                        for r, cost in costs[i + 1].items() if r and (r % 2 == 1) == (last == "u")]
                least = min([least, *(k[0] for k in kept)])
                options += [(cost, "D" * i + "K" + _traced(codes, costs, last, i + 1, r)) for cost, i, r in kept
                            if cost == least]
            if options:
                found[before + last] = min(options)
    return found


def joined(parts: list[dict[str, tuple[int, str]]]) -> dict[str, tuple[int, str]]:
    """The cheapest edits of consecutive runs of turns, by the states before the first and after the last."""
    whole = parts[0]
    for part in parts[1:]:
        options: dict[str, tuple[int, str]] = {}
        for a, (cost, edits) in whole.items():
            for b, (more, rest) in part.items():
                if a[1] == b[0] and (cost + more, edits + rest) < options.get(a[0] + b[1], (_FAR, "")):
                    options[a[0] + b[1]] = cost + more, edits + rest
        whole = options
    return whole


def _packed(found: dict[str, tuple[int, str]]) -> str:
    return ";".join(f"{key}{cost}:{edits}" for key, (cost, edits) in found.items())


def _unpacked(text: str) -> dict[str, tuple[int, str]]:
    parts = (entry[2:].partition(":") + (entry[:2],) for entry in text.split(";"))
    return {key: (int(cost), edits) for cost, _, edits, key in parts}


def _aligned_all(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: _packed(aligned(c)))


def _joined_all(parts: pd.Series) -> pd.Series:
    return parts.map(lambda p: p[0] if len(p) == 1 else _packed(joined([_unpacked(x) for x in p])))


def _best_all(parts: pd.Series) -> pd.DataFrame:
    """A conversation may end empty or with an assistant's turn."""
    found = parts.map(_unpacked)
    return pd.DataFrame([min(f[k] for k in ("--", "-a") if k in f) for f in found], columns=["cost", "audit"])


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``conv, at, turn, role, text``: every turn with its place in its conversation, from 0.

    Turns are ordered by number (null first), role and text; repeated rows are repeated turns.
    ``conv`` is a struct, so that turns without an id form one conversation.
    """
    named = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    placed = staged(numbered_by(named, [F.col(c).asc_nulls_first() for c in ("conv", "turn", "role", "text")], "place"), "turns")
    starts = staged(placed.groupBy("conv").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("start")), "starts")
    return joined_lookup(placed, starts, "conv", "rows").select("conv", (F.col("place") - F.col("start")).alias("at"),
                                                                "turn", "role", "text")


def _judged(ordered: DataFrame) -> DataFrame:
    """Every turn without its text: conv, at, turn, initial, its first fault and the code for alignment."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    ended = F.coalesce(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.lit(False))
    rows = ordered.select("conv", "at", "turn", "role", F.md5("text").alias("digest"), has_words.alias("words"), ended.alias("ended"))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("at")) > 1
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(~F.col("words"), "blank").when(again, "duplicate").when(~F.col("ended"), "truncated")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("known"))
            .otherwise(F.col("known")))
    return rows.select("conv", "at", "turn", initial.alias("initial"), known.alias("known"), fault.alias("fault")).withColumn("code", code)


def conversation_audits(ordered: DataFrame) -> DataFrame:
    """Per conversation: conv, gaps, blank, duplicate, truncated, illegal, cost and audit.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no sentence end).  ``illegal`` counts neighbours whose roles may not follow one
    another, ``gaps`` the missing turn numbers.  ``audit`` has a letter for each edit of the
    cheapest repair: Keep, Rename the role, Delete, Insert.
    """
    part = F.floor(F.col("at") / SEGMENT)
    # The last turn of a segment also stands before the next one, so that all neighbours meet.
    parts = F.when(F.col("at") % SEGMENT == SEGMENT - 1, F.array(part, part + 1)).otherwise(F.array(part))
    order = Window.partitionBy("conv", "part").orderBy("at")
    rows = _judged(ordered).withColumn("part", F.explode(parts))
    rows = rows.withColumns({"before": F.lag("initial").over(order), "turn_before": F.lag("turn").over(order)}).where(
        F.col("at") >= F.col("part") * SEGMENT)
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda r: r["code"]), "")
    faults = ["blank", "duplicate", "truncated"]
    segments = staged(rows.groupBy("conv", "part").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults], F.count_if(illegal).alias("illegal"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), codes.alias("codes")), "segments")
    counts = segments.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in [*faults, "illegal"]])

    edits = segments.select("conv", "part", F.pandas_udf(_aligned_all, "string")("codes").alias("edits"))
    runs = (segments.agg(F.max("part")).first()[0] or 0) + 1
    while runs > 1:
        runs = math.ceil(runs / SEGMENT)
        gathered = F.transform(F.array_sort(F.collect_list(F.struct("part", "edits"))), lambda r: r["edits"])
        edits = staged(edits.groupBy("conv", F.floor(F.col("part") / SEGMENT).alias("next")).agg(gathered.alias("all"))
                       .select("conv", F.col("next").alias("part"), F.pandas_udf(_joined_all, "string")("all").alias("edits")), "joined_segments")
    best = edits.select("conv", F.pandas_udf(_best_all, "cost long, audit string")("edits").alias("best"))
    return staged(counts.join(best, "conv").select("conv", "gaps", *faults, "illegal", "best.cost", "best.audit"), "audits")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str | None, str | None]]:
    """The turns of each repaired conversation, after an entry with its id alone.

    Each conversation arrives as its audit, then its turns in order; nothing but the audit is held.
    """
    audit, place, role = "", 0, ""

    def inserted() -> Iterator[tuple[None, str, str]]:
        nonlocal place, role
        while audit[place:place + 1] == "I":
            place, role = place + 1, ROLES[OTHER.get(role[:1], "u")]
            yield None, role, ""

    for batch in batches:
        for conv, at, old, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "at", "role", "text"))):
            if at < 0:
                audit, place, role = text, 0, ""
                yield conv, None, None
            else:
                edit, place = audit[place], place + 1
                if edit != "D":
                    role = old if edit == "K" else ROLES[OTHER.get(role[:1], "u")]
                    yield None, role, text
            yield from inserted()


def _with_audits(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    first = audits.select("conv", F.lit(-1).cast("long").alias("at"), F.lit(None).cast("string").alias("role"),
                          F.col("audit").alias("text"))
    return (first.unionByName(ordered.select("conv", "at", "role", "text"))
            .repartition("conv").sortWithinPartitions("conv", "at"))


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv, turn, role, text``: the turns of the repaired conversations, numbered from 0."""
    rows = _with_audits(ordered, audits)
    kinds = [to_arrow_type(rows.schema["conv"].dataType), pa.int64(), pa.string(), pa.string()]

    def batch(turns: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*turns), kinds)], ["conv", "turn", "role", "text"])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held, size, turn = None, [], 0, 0
        for start, role, text in _repaired(batches):
            if role is None:
                conv, turn = start, 0
                continue
            held.append((conv, turn, role, text))
            turn, size = turn + 1, size + len(text)
            if len(held) == 4096 or size > SLICE_BYTES:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return rows.mapInArrow(repair, StructType([rows.schema["conv"], *_TURN_FIELDS]))


def repaired_digests(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv, repaired_sha256``: the SHA-256 of each repaired conversation, a line ``role:text`` for each turn."""
    rows = _with_audits(ordered, audits)
    kind = to_arrow_type(rows.schema["conv"].dataType)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, digest, turns = None, None, 0
        for start, role, text in _repaired(batches):
            if role is None:
                if digest:
                    yield conv, digest.hexdigest()
                conv, digest, turns = start, hashlib.sha256(), 0
                continue
            digest.update(f"{chr(10) if turns else ''}{role}:{text}".encode())
            turns += 1
        if digest:
            yield conv, digest.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(batches)
        while part := list(islice(found, 4096)):
            conv, digest = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(conv, kind), pa.array(digest)], ["conv", "repaired_sha256"])

    return rows.mapInArrow(digest, StructType([rows.schema["conv"], StructField("repaired_sha256", StringType())]))


def repair_report(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per id in ``conversations``: gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.

    An id without turns has zeros, an empty audit and the digest of the empty string.
    """
    ordered = ordered_turns(turns, conv_col)
    audits = conversation_audits(ordered)
    found = audits.join(repaired_digests(ordered, audits), "conv")
    wanted = conversations.select(F.struct(F.col(conv_col).alias("id")).alias("conv")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return wanted.join(found, "conv", "left").select(
        F.col("conv.id").alias(conv_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
        .alias("repaired_sha256"))
