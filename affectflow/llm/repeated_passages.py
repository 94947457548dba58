"""Removal of long passages that occur more than once anywhere in a corpus.

Every window of ``length`` bytes has an anchor: the short run of bytes in it whose hash is least.
Equal windows have equal anchors, so windows can only be repeated where their anchor is.  The
stretches of text around repeated anchors are gathered by anchor, each distinct one once, and a
suffix array over them, with the prefixes that neighbours share, tells which windows occur again.
Where one anchor stands in too many different surroundings for one task, its windows are gathered by
the bytes next to the anchor as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affectflow.llm.staging import in_blocks, joined_lookup, row_key, staged
from affectflow.llm.suffix_arrays import common_prefixes, suffix_array
from affectflow.llm.textarrays import SliceHash, slices, utf8, whole_groups

ANCHOR_BYTES = 32
SHARD_BYTES = 2_000_000
# Small groups share a suffix array of about this size; its work arrays take some 150 bytes a byte.
TABLE_BYTES = 1_000_000


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first and last window start, anchor hash, content hash and anchor place of every stretch.

    A stretch is a run of windows of one document with the same anchor, whose place is counted
    from the start of the stretch.
    """
    width = length - ANCHOR_BYTES + 1
    n = len(data) - ANCHOR_BYTES + 1
    if n < width:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashed = SliceHash(data)
    places = np.arange(n)
    anchors = hashed(places, places + ANCHOR_BYTES)
    least = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    least[:n] = (anchors & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    rows = least.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = n - width + 1
    at = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.zeros(windows + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(room, offsets[:-1][long], 1)
    np.add.at(room, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(room[:-1]) > 0
    new = np.concatenate(([True], at[1:] != at[:-1]))
    new[np.minimum(offsets[:-1], windows - 1)] = True
    new |= np.concatenate(([True], ~inside[:-1]))
    first = np.flatnonzero(new & inside)
    closes = np.concatenate((new[1:] | ~inside[1:], [True]))
    last = np.flatnonzero(closes & inside)
    document = np.searchsorted(offsets, first, "right") - 1
    return (document, first - offsets[document], last - offsets[document], anchors[at[first]].view(np.int64),
            hashed(first, last + length).view(np.int64), at[first] - first)


def repeated_windows(pieces: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first and last start of each run of windows that occur again in any piece.

    ``copies`` says how often each piece stands in the corpus.
    """
    sizes = np.array([len(p) for p in pieces])
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes + 1) - 1
    symbols[ends] = 1
    symbols[-1] = 0
    order = suffix_array(symbols)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    fits = np.zeros(len(symbols), bool)
    fits[:-1] = ends[piece] - np.arange(len(piece)) >= length
    shared = common_prefixes(symbols, order)
    same = np.zeros(len(order), bool)
    same[1:] = (shared[1:] >= length) & fits[order[1:]] & fits[order[:-1]]
    group = np.cumsum(~same) - 1
    weights = np.where(fits[order], copies[piece[np.minimum(order, len(piece) - 1)]], 0)
    again = np.zeros(len(symbols), bool)
    again[order] = (np.bincount(group, weights)[group] >= 2) & fits[order]
    step = np.diff(np.concatenate(([0], again.view(np.int8), [0])))
    first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1) - 1
    start = (ends - sizes)[piece[first]]
    return piece[first], first - start, last - start


def by_surroundings(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` of the anchors marked ``crowded``, cut so that equal windows share a ``context``.

    A window holds at least half of its other bytes whole after the anchor or, failing that,
    before it.  Each piece is cut into the windows of either kind, and these are gathered by the
    anchor and those bytes.  ``shift`` says where the part begins in its piece.  Pieces of other
    anchors stay whole, with the anchor as their context.
    """
    half = (length - ANCHOR_BYTES) // 2
    reach = length - ANCHOR_BYTES - half
    place, last = F.col("place"), F.col("size") - length

    def part(context: Column, first: Column | int, last: Column) -> Column:
        first = F.lit(first) if isinstance(first, int) else first
        size = last - first + length
        return F.struct(context.alias("context"), first.cast("long").alias("shift"), size.cast("long").alias("size"),
                        F.substr("piece", (first + 1).cast("int"), size.cast("int")).alias("piece"))

    def beside(side: str, start: Column) -> Column:
        return F.xxhash64("anchor", F.lit(side), F.substr("piece", start.cast("int") + 1, F.lit(half)))

    after = F.when(last >= place - reach, part(beside("after", place + ANCHOR_BYTES), F.greatest(place - reach, F.lit(0)), last))
    before = F.when(place > reach, part(beside("before", place - half), 0, F.least(last, place - reach - 1)))
    parts = F.when(F.col("crowded"), F.array_compact(F.array(after, before))).otherwise(F.array(part(F.col("anchor"), 0, last)))
    return pieces.select("anchor", "node", "copies", F.explode(parts).alias("part")).select("anchor", "node", "copies", "part.*")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              length: int = 400) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Removes every byte covered by a string of ``length`` bytes that also starts anywhere else,
    in the same document or another; strings never cross documents.  All strings are judged on
    the texts given, so every copy of a passage goes.  ``kept_bytes`` joins what is left of the
    UTF-8 text.  A null text counts as empty.  Columns with the new names are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    keyed = docs.select(*[c for c in docs.columns if c not in new], row_key(id_col, text_col).alias("_row"))
    texts = keyed.select(F.col("_row").alias("row"), F.col(text_col).cast("string").alias("text"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            document, *facts = anchored_stretches(*utf8(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(document)), *map(pa.array, facts)],
                                             ["row", "first", "last", "anchor", "node", "place"])

    found = staged(texts.mapInArrow(stretches, "row binary, first long, last long, anchor long, node long, place long"), "stretches")
    common = staged(found.groupBy("anchor").count().where("count > 1"), "anchors")
    found = staged(joined_lookup(found, common, "anchor", "count"), "repeated")
    distinct = found.groupBy("anchor", "node").agg(F.count(F.lit(1)).alias("copies"),
                                                   F.min(F.struct("row", "first", "last", "place")).alias("at"))
    wanted = distinct.groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("at.first", "at.last", "at.place", "anchor", "node", "copies")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            lists = batch.column("cuts")
            facts = lists.flatten()
            base = np.repeat(offsets[:-1], lists.value_lengths().to_numpy())
            starts = base + facts.field("first").to_numpy()
            ends = base + facts.field("last").to_numpy() + length
            yield pa.RecordBatch.from_arrays(
                [facts.field("anchor"), facts.field("node"), facts.field("copies"), facts.field("place"), pa.array(ends - starts),
                 pa.array([data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                ["anchor", "node", "copies", "place", "size", "piece"])

    pieces = staged(texts.join(wanted, "row").mapInArrow(
        cut, "anchor long, node long, copies long, place long, size long, piece binary"), "pieces")
    crowded = staged(pieces.groupBy("anchor").agg(F.sum("size").alias("load")).where(F.col("load") > SHARD_BYTES)
                     .select("anchor", F.lit(True).alias("crowded")), "crowded")
    parts = by_surroundings(pieces.join(crowded, "anchor", "left"), length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meeting", "size", min(TABLE_BYTES, SHARD_BYTES)):
            # Meetings of one context share blocks; a piece met twice in one table is no repetition.
            twice = group.select(["context", "node"]).to_pandas().duplicated().to_numpy()
            group = group.filter(pa.array(~twice)).combine_chunks()
            piece, first, last = repeated_windows(group.column("piece").to_pylist(), group.column("copies").to_numpy(), length)
            shift = group.column("shift").to_numpy()[piece]
            yield from group.select(["anchor", "node"]).take(pa.array(piece)).append_column(
                "from", [pa.array(first + shift)]).append_column("to", [pa.array(last + shift)]).combine_chunks().to_batches()

    spans = (in_blocks(parts, "context", "size", SHARD_BYTES, least_rows=1).select(
        "meeting", "context", "anchor", "node", "copies", "shift", "size", "piece").repartition("meeting").sortWithinPartitions("meeting")
        .mapInArrow(compare, "anchor long, node long, from long, to long"))
    removed = (found.join(spans, ["anchor", "node"])
               .select(F.col("row").alias("_row"), F.struct((F.col("first") + F.col("from")).alias("a"),
                                                            (F.col("first") + F.col("to") + length).alias("b")).alias("s"))
               .groupBy("_row").agg(F.collect_set("s").alias("_spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            data, offsets = utf8(batch.column(text_col))
            lists = batch.column("_spans")
            facts = lists.flatten()
            base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, base + facts.field("a").to_numpy(), 1)
            np.add.at(depth, base + facts.field("b").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            sums = np.concatenate(([0], np.cumsum(gone)))
            runs = np.concatenate(([0], np.cumsum(begins)))
            left = data[~gone]
            kept = offsets - sums[offsets]
            rest = [c for c in batch.schema.names if c != "_spans"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets])),
                 pa.array(np.diff(runs[offsets])),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(left)])],
                [*rest, *new])

    plain = keyed.drop("_row")
    schema = plain.select("*", *[F.lit(0).cast("long").alias(c) for c in new[:3]], F.lit(b"").alias(new[3])).schema
    return keyed.join(removed, "_row", "left").drop("_row").mapInArrow(remove, schema)
