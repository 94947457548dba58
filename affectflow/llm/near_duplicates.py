"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affectflow.llm.components import connected_components
from affectflow.llm.staging import in_blocks, staged
from affectflow.llm.textarrays import mix, shingles, slices, utf8, whole_groups

BANDS, ROWS = 16, 4

_draw = np.random.Generator(np.random.PCG64(11))
_FACTORS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def signature(values: np.ndarray) -> np.ndarray:
    """The minima of 64 universal hash functions over a non-empty set of shingle hashes."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for start in range(0, len(values), 8192):
        part = values[start:start + 8192]
        np.minimum(least, (_FACTORS[:, None] * part + _TERMS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + rows[:, :, k])
    return keys.view(np.int64)


def document_signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``id, text_key, n_shingles, signature, bands`` for every row, from its whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles(*utf8(batch.column("text")), size)
            signs = np.array([signature(x) if len(x) else np.zeros(BANDS * ROWS, np.uint32) for x in sets])
            keys = band_keys(signs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([x.tobytes() if len(s) else None for x, s in zip(signs, sets)], pa.binary()),
                 pa.array([x if len(s) else [] for x, s in zip(keys, sets)], pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "signature", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("text_key"),
                       F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(sign, f"id {kind}, text_key binary, n_shingles long, signature binary, bands array<long>")


def spanning_links(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph in which ``matches(i, others)`` tells the neighbours of i.

    Rows already connected to i are not compared with it again, so a dense group costs little.
    """
    group = np.arange(n)
    links = []
    for i in range(n - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if not len(others):
            continue
        for j in others[matches(i, others)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _forest(batches: Iterator[pa.RecordBatch], links_of: Callable[[pa.Table], list[tuple[int, int]]]
            ) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "meeting"):
        links = links_of(group) if group.num_rows > 1 else []
        if links:
            nodes = group.column("node").combine_chunks()
            a, b = (nodes.take(pa.array(x)) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])


def proposed_links(texts: DataFrame, threshold: float, limit: int = 8192) -> DataFrame:
    """Links between texts that share a band and whose signatures look similar enough.

    The estimate may fall five standard deviations below the threshold, so that it misses no more
    pairs than the bands do.  Only a spanning forest
    of each bucket is returned.
    """
    least = threshold - 5 * (threshold * (1 - threshold) / (BANDS * ROWS)) ** 0.5

    def alike(group: pa.Table) -> list[tuple[int, int]]:
        signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(group.num_rows, -1)
        return spanning_links(len(signs), lambda i, others: (signs[others] == signs[i]).mean(axis=1) >= least)

    buckets = texts.select("node", F.explode("bands").alias("band")).withColumn("one", F.lit(1))
    met = in_blocks(buckets, "band", "one", limit).select("node", "meeting")
    return (met.join(texts.select("node", "signature"), "node").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(lambda batches: _forest(batches, alike), "a binary, b binary").distinct())


def confirmed_links(texts: DataFrame, percent: int, size: int, limit: int = 2_000_000) -> DataFrame:
    """Links of each cluster whose full sets satisfy 100 * intersection >= percent * union.

    ``texts`` has ``node, cluster, n_shingles, text``.  Only a spanning forest of the links is
    returned; it connects exactly the texts that the links connect.
    """

    def alike(group: pa.Table) -> list[tuple[int, int]]:
        sets = [x for part in slices(iter(group.select(["text"]).to_batches()), "text")
                for x in shingles(*utf8(part.column("text")), size)]
        sizes = np.array([len(x) for x in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(codes.max() + 1, np.int32)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            out = np.zeros(len(others), bool)
            for k in np.flatnonzero(fits).tolist():
                j = others[k]
                both = int(marked[codes[starts[j]:starts[j] + sizes[j]]].sum())
                out[k] = 100 * both >= percent * (sizes[i] + sizes[j] - both)
            marked[own] = 0
            return out

        return spanning_links(len(sets), linked)

    return (in_blocks(texts, "cluster", "n_shingles", limit).select("meeting", "node", "text")
            .repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(lambda batches: _forest(batches, alike), "a binary, b binary").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    size: int = 5) -> DataFrame:
    """``id_col, n_shingles, component_id, kept, text_key, group_key`` for every row of ``docs``.

    Two documents are linked when 100 * intersection >= percent * union holds for their sets of
    word runs; ``component_id`` is the smallest id reachable over links.  ``kept`` is true where
    that is the row's own id (null ids count as equal), so repeated rows stay together.  A null
    or blank text has no shingles and no links.  ``text_key`` identifies the text and ``group_key``
    the group of linked texts.  Bands miss a pair at 0.85 similarity with a
    probability below 1e-5, at 0.8 with one of about 2e-4.
    """
    signed = staged(document_signatures(docs, id_col, text_col, size), "signatures")
    texts = staged(signed.where("n_shingles > 0").dropDuplicates(["text_key"])
                   .withColumnRenamed("text_key", "node"), "texts")
    clusters = connected_components(proposed_links(texts, percent / 100))
    sampled = clusters.join(texts.select("node", "id", "n_shingles"), "node").select(
        "node", F.col("root").alias("cluster"), "n_shingles", _same("id").alias("sample"))
    bodies = docs.select(_text_key(text_col).alias("node"),
                         _same(id_col).alias("sample"),
                         F.col(text_col).alias("text"))
    found = bodies.join(sampled, ["node", "sample"]).dropDuplicates(["node"])
    roots = connected_components(confirmed_links(found, percent, size))
    placed = signed.select("id", "text_key", "n_shingles").join(
        roots.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
    return (placed.join(least, "root", "left").withColumn("component_id", component)
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("component_id").eqNullSafe(F.col("id")).alias("kept"), "text_key",
                    F.col("root").alias("group_key")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                            size: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; texts without words all stay."""
    found = near_duplicates(docs, id_col, text_col, percent, size)
    one = (found.where("kept and n_shingles > 0").select(_same(id_col).alias("_id"), F.col("text_key").alias("_text"),
                                                         F.col("group_key").alias("_group"))
           .dropDuplicates(["_group"]))
    keyed = docs.withColumns({"_id": _same(id_col), "_text": _text_key(text_col)})
    words = keyed.join(one, ["_id", "_text"]).dropDuplicates(["_group"])
    blank = keyed.where(~F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return words.select(docs.columns).unionByName(blank.select(docs.columns))


def _same(id_col: str) -> Column:
    """The id as text, so that null ids can be joined too."""
    return F.coalesce(F.col(id_col).cast("string"), F.lit("~"))


def _text_key(text_col: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))
