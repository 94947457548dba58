"""Mixing sources to target weights: Sainte-Lague quotas of equal-token blocks, dealt over shards."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectflow.llm.quality_rules import WORD
from affectflow.llm.staging import numbered, staged

BLOCK_WORDS = 128
SHARD_WORDS = 4_000_000


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Give ``seats`` to the highest quotients votes / 1, votes / 3, votes / 5, ...; ties go to the first."""
    won = np.zeros(len(votes), np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return won
    low, high = 0.0, 2 * float(votes.max())
    for _ in range(100):
        middle = (low + high) / 2
        if np.floor((votes / middle + 1) / 2).sum() > seats:
            low = middle
        else:
            high = middle
    won = np.floor((votes / high + 1) / 2).astype(np.int64)
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes.tolist(), won.tolist())) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        i = queue[0][1]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """``source, source_size, target``: the words each source should contribute.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times
    all words by them.  No target exceeds ``ceiling`` times its source's size; the excess goes to
    the other sources by weight until none exceeds it.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source", "_n")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    sources = staged(sources.withColumn("weight", turn), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full = ceiling * F.col("source_size")
    rate, before = 0.0, None
    while True:
        capped = F.lit(rate) * F.col("weight") >= full
        at_cap, rest, n = sources.agg(F.sum(F.when(capped, full)), F.sum(F.when(~capped, F.col("weight"))),
                                      F.count(F.when(capped, 1))).first()
        if n == before or not rest:
            break
        rate, before = (total - (at_cap or 0.0)) / rest, n
    return sources.select("source", "source_size", F.least(F.lit(rate) * F.col("weight"), full).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``cut_start`` and ``cut_size``.

    Every shard holds a seeded share of all documents.  In it, the words of each source stand in
    a seeded order, in blocks of equal size.  Sainte-Lague quotas say how many blocks the mix
    takes of each source.  Every shard gives its part of them in whole blocks, and what rounding
    leaves over goes to the next shard, so small sources meet their targets too.  The blocks follow one another from a seeded one, round and round.  A
    document is thus taken ``copies`` times whole, plus ``cut_size`` words from word ``cut_start``
    on (round the end, if need be); ``taken`` counts all these words.  The same input gives the same
    mix.  A null text has no words and is not taken.  Columns with the new names are replaced.
    """
    new = ["size", "source_size", "target", "taken", "copies", "cut_start", "cut_size"]
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    counted = docs.select(*[c for c in docs.columns if c not in new or c in (id_col, text_col, source_col)],
                          size.alias("_size"), order.alias("_order"), F.col(source_col).alias("_source"))
    sizes = staged(counted.groupBy("_source", F.pmod("_order", F.lit(4096)).alias("_slot"))
                   .agg(F.sum("_size").alias("size")).withColumnRenamed("_source", "source"), "sizes")
    targets = staged(source_targets(sizes, weights, share, ceiling), "targets")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_WORDS))
    shard = F.pmod(F.xxhash64("_order"), F.lit(shards))
    counted = counted.withColumn("_shard", shard)

    def quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        votes = rows["target"].to_numpy()
        return rows.assign(blocks=apportion(votes, int(round(votes.sum() / BLOCK_WORDS))))

    def dealt(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_shard")
        due = rows["blocks"] * BLOCK_WORDS * (rows["words"].cumsum() / rows["source_size"].clip(lower=1))
        take, taken = [], 0
        for goal, most in zip(due.tolist(), (ceiling * rows["words"]).astype("int64").tolist()):
            take.append(max(0, min(int((goal - taken) / BLOCK_WORDS + 0.5) * BLOCK_WORDS, most)))
            taken += take[-1]
        return pd.DataFrame({"_shard": rows["_shard"], "_source": rows["source"], "_all": rows["words"], "_take": take,
                             "source_size": rows["source_size"], "target": rows["target"]})

    held = counted.groupBy("_shard", F.col("_source").alias("_s")).agg(F.sum("_size").alias("words"))
    seats = targets.groupBy().applyInPandas(quotas, "source string, source_size long, target double, blocks long")
    quota = (held.join(seats, F.col("_s").eqNullSafe(F.col("source"))).drop("_s").groupBy("source")
             .applyInPandas(dealt, "_shard long, _source string, _all long, _take long, source_size long, target double"))
    placed = _places(counted, id_col).alias("d").join(
        quota.alias("q"), (F.col("d._shard") == F.col("q._shard")) & F.col("d._source").eqNullSafe(F.col("q._source")))
    blocks = F.greatest(F.ceil(F.col("_all") / BLOCK_WORDS), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed), F.col("d._shard"), F.col("d._source")), blocks) * BLOCK_WORDS
    here = F.pmod(F.col("_start") - first, F.greatest("_all", F.lit(1)))
    rest = F.when(F.col("_all") > 0, F.col("_take") % F.col("_all")).otherwise(0)
    head = F.greatest(F.least("_size", rest - here), F.lit(0))
    tail = F.greatest(here + F.col("_size") - F.col("_all"), F.lit(0))
    tail = F.least(tail, rest)
    copies = F.when(F.col("_all") > 0, F.floor(F.col("_take") / F.col("_all"))).otherwise(0)
    columns = [F.col(f"d.`{c}`") for c in counted.columns if not c.startswith("_") and c not in new]
    return placed.select(
        *columns, F.col("_size").alias("size"), "q.source_size", "q.target",
        (copies * F.col("_size") + F.least(head + tail, "_size")).cast("long").alias("taken"), copies.cast("int").alias("copies"),
        F.when(head > 0, 0).otherwise(F.col("_size") - tail).cast("int").alias("cut_start"),
        F.least(head + tail, "_size").cast("int").alias("cut_size"))


def _places(counted: DataFrame, id_col: str) -> DataFrame:
    """Where the words of every document begin among those of its source in its shard."""
    before = (Window.partitionBy("_shard", "_source").orderBy("_order", id_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    return counted.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: whole documents, repeated as often as they are
    taken, and for the documents at the edges of the taken blocks the words taken of them."""
    mixed = mix_sources(docs.withColumn("_text", F.col(text_col)), text_col=text_col, **options)
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(pieces, F.col("cut_start") + 1, F.col("cut_size")), "")
    texts = F.when(F.col("cut_size") == F.col("size"), F.array_repeat(F.col(text_col), F.col("copies") + 1)).when(
        F.col("cut_size") > 0, F.concat(F.array_repeat(F.col(text_col), F.col("copies")), F.array(part))).otherwise(
        F.array_repeat(F.col(text_col), F.col("copies")))
    taken = mixed.where("taken > 0").withColumn(text_col, F.explode(texts))
    return taken.select(docs.columns)
