"""SimHash fingerprints of whole texts and exact groups of fingerprints that differ in few bits.

Two fingerprints that differ in at most ``radius`` bits have population counts that differ by at
most ``radius`` in total, also when the counts of their four quarters are taken one by one.
Fingerprints are therefore gathered in tiles with equal quarter counts; only tiles whose counts
are close enough are compared, with exclusive-or and bit counts over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.llm.components import connected_components
from affectflow.llm.staging import joined_lookup, staged
from affectflow.llm.textarrays import slices

SEED = 42
# A tile holds at most about this many fingerprints; larger ones are dealt into blocks.
TILE_ROWS = 16384
# Cells of one comparison, which bound the work arrays.
CELLS = 1 << 21

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, size: int = 3) -> int:
    """The 64-bit SimHash of the runs of ``size`` words, repeats included.

    A bit is 1 if it is set in more than half of the runs' XXH64 values.  A-Z count as a-z; a text
    with fewer words is one run; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    values = (xxhash.xxh64_intdigest(run, SEED) for run in
              map(b" ".join, zip(*(islice(words, k, None) for k in range(size)))))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(values, 8192), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``id, fingerprint`` for every row; the 64 bits stand in a signed long."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t or b"", size) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(sign, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of every node's group after joining the groups of ``a`` and ``b``."""
    while True:
        before = roots
        least = np.minimum(roots[a], roots[b])
        roots = roots.copy()
        for ends in (before[a], before[b], a, b):
            np.minimum.at(roots, ends, least)
        roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def close_groups(a: np.ndarray, b: np.ndarray | None, radius: int) -> np.ndarray:
    """Group roots of the fingerprints ``a`` followed by ``b`` under links from a to b (within a without b)."""
    others, shift = (a, 0) if b is None else (b, len(a))
    roots = np.arange(len(a) + (0 if b is None else len(b)))
    step = max(1, CELLS // max(1, len(others)))
    for start in range(0, len(a), step):
        near = np.bitwise_count(a[start:start + step, None] ^ others) <= radius
        if near.any():
            i, j = np.nonzero(near)
            roots = merged(roots, i + start, j + shift)
    return roots


def _links(pairs: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        found = []
        for a, b in zip(batch.column("own"), batch.column("other")):
            a = a.values.to_numpy().view(np.uint64)
            b = b.values.to_numpy().view(np.uint64) if b.is_valid else None
            roots = close_groups(a, b, radius)
            moved = np.flatnonzero(roots != np.arange(len(roots)))
            if len(moved):
                both = a if b is None else np.concatenate((a, b))
                found.append((both[moved], both[roots[moved]]))
        if found:
            ends = [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])


def close_links(prints: DataFrame, radius: int = 2, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct fingerprints that differ in ``radius`` bits or fewer.

    ``prints`` has one row per ``fingerprint``.  Each tile meets itself and the half of its
    neighbours that follow it, so every pair is compared once.  The table of tile sizes has at
    most 17**4 rows whatever the input, hence its broadcast.
    """
    quarter = lambda k: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)))
    tile = sum((quarter(k).cast("int") * 32 ** k for k in range(1, 4)), quarter(0).cast("int"))
    tiled = prints.select("fingerprint", tile.alias("tile"))
    sizes = staged(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("blocks")), "tile_sizes")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tiles = staged(tiled.join(F.broadcast(sizes), "tile").groupBy("tile", block.alias("block")).agg(
        F.collect_list("fingerprint").alias("prints")), "tiles")

    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    counts = [F.shiftright("tile", 5 * k).bitwiseAND(F.lit(31)) for k in range(4)]
    targets = F.array(*[F.when(F.lit(True) if not any(d) else
                               sum(((c + s).between(0, 16).cast("int") for c, s in zip(counts, d)), F.lit(0)) == 4,
                               F.col("tile") + sum(s * 32 ** k for k, s in enumerate(d))) for d in steps])
    visits = (tiles.select(F.col("tile").alias("from"), F.col("block").alias("from_block"), F.col("prints").alias("other"),
                           F.explode(F.array_compact(targets)).alias("tile"))
              .join(F.broadcast(sizes), "tile")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where((F.col("from") != F.col("tile")) | (F.col("from_block") <= F.col("block"))))
    same = (F.col("from") == F.col("tile")) & (F.col("from_block") == F.col("block"))
    pairs = visits.join(tiles, ["tile", "block"]).select(F.col("prints").alias("own"), F.when(~same, F.col("other")).alias("other"))
    return pairs.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")


def close_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 2,
                    size: int = 3) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest id reachable over links (null only if all of them are null).  Null and blank texts have
    fingerprint 0 and link like any other.  Repeated rows stay and share their component; an empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    signed = staged(fingerprints(docs, id_col, text_col, size), "fingerprints")
    prints = staged(signed.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows")), "prints")
    roots = connected_components(close_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    placed = staged(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    components = staged(placed.join(groups, "root").select("fingerprint", "rows", "component_id"), "components")
    return joined_lookup(signed, components, "fingerprint", "rows").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
