"""Tokenised corpora as files of compressed id blocks, in the order of the documents' ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from affectflow.llm.id_coder import decode_ids, encode_ids
from affectflow.llm.textarrays import slices

BLOCK_TOKENS = 1 << 20
#: Words that byte-level tokenizers cut between the groups, so that each part can be encoded apart.
#: A space inside a run of white space, or at the end of one that ends the text.
_INNER_SPACE = re.compile(r" (?<=\s )(?=\s|\Z)")
_PARTS = re.compile(r"( ?[A-Za-z]+)([.,]?)(\n?)([A-Za-z]*)")


class WordwiseTokenizer:
    """A byte-level tokenizer that encodes each distinct word once.

    Byte-level tokenizers cut a text before every single space between words, so the pieces
    between such spaces can be encoded apart and remembered.  Texts with a space inside a run of
    white space are encoded as a whole, as such runs stay together.  Spark runs a task on every core, so the library's own threads are off.
    """

    def __init__(self, definition: str, cache_size: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._cache: dict[str, list[int]] = {}
        self._cache_size = cache_size
        self.vocabulary = self._tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_batch(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The ids of every text; null has none."""
        words = [[] if not t else [t] if _INNER_SPACE.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t]
                 for t in texts]
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        cache = self._cache
        new = list({w for text in words for w in text} - cache.keys())
        parts = {w: [p for p in m.groups() if p] if (m := _PARTS.fullmatch(w)) else [w] for w in new}
        unknown = list({p for x in parts.values() for p in x} - cache.keys())
        cache.update(zip(unknown, self._encode(unknown)))
        for word, x in parts.items():
            if len(x) > 1:
                cache[word] = [i for p in x for i in cache[p]]
        for text in words:
            ids: list[int] = []
            for word in text:
                ids += cache[word]
            yield ids
        for word in new:
            if len(word) > 64:
                del cache[word]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each and write them in ascending order of their ids.

    ``tokenizer`` is the JSON text of a byte-level tokenizer without a prefix space.  A null text
    is encoded as an empty one; null ids come first; rows with equal ids are ordered by text.  A
    block holds whole documents, about a million tokens, with their ids and lengths beside it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordwiseTokenizer(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        ids: list[pa.Array] = []
        held: list[np.ndarray] = []
        count = 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(held)
            lengths = pa.array([len(x) for x in held], pa.int64())
            names = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([start]), pa.array([len(joined)]),
                 pa.array([encode_ids(joined, max(words.vocabulary, end_id + 1))], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                 pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), lengths)],
                ["part", "start", "n_tokens", "block", "ids", "lengths"])

        for batch in slices(batches, "text"):
            ids.append(batch.column("id"))
            for found in words.encode_batch(batch.column("text").to_pylist()):
                found.append(end_id)
                held.append(np.array(found, np.uint32))
                count += len(found)
            if count >= BLOCK_TOKENS:
                yield block()
                start += count
                ids, held, count = [], [], 0
        if held:
            yield block()

    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"part long, start long, n_tokens long, block binary, ids array<{kind}>, lengths array<long>")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, token_bytes`` per document: where its ids begin among all ids of
    the files, how many they are, and the ids as little-endian 32-bit integers."""
    blocks = spark.read.parquet(path)
    kind = dict(blocks.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = decode_ids(batch.column("block")[k].as_py())
                lengths = batch.column("lengths")[k].values.to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                names = batch.column("ids")[k].values
                base = batch.column("first")[k].as_py()
                for a in range(0, len(lengths), 1024):
                    b = min(a + 1024, len(lengths))
                    data = ids[starts[a]:ends[b - 1]].astype("<u4").tobytes()
                    cuts = 4 * np.append(starts[a:b] - starts[a], ends[b - 1] - starts[a])
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(a, b - a), pa.array(base + starts[a:b]), pa.array(lengths[a:b]),
                         pa.Array.from_buffers(pa.binary(), b - a,
                                               [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])],
                        [id_col, "start", "n_tokens", "token_bytes"])

    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("start") + F.col("offset")).alias("first"), "block", "ids", "lengths")
            .mapInArrow(decode, f"`{id_col}` {kind}, start long, n_tokens long, token_bytes binary"))
