"""Licence notices in texts: MinHash over overlapping windows proposes them, exact shingles verify them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.llm.licence_texts import WORDINGS
from affectflow.llm.textarrays import PUNCTUATION, SliceHash, mix, slices, utf8, words

BANDS = 24
_draw = np.random.Generator(np.random.PCG64(23))
_FACTORS = _draw.integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _draw.integers(0, 2**63, BANDS, dtype=np.uint64)


def _runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of ``size`` words at every word, with 0 where a document ends first, and the
    word offsets of the documents.  Case and punctuation do not count."""
    starts, ends, bounds = words(data, offsets, PUNCTUATION)
    hashed = SliceHash(data, fold_case=True)(starts, ends)
    runs = np.zeros(len(hashed), np.uint64)
    n = max(0, len(hashed) - size + 1)
    for k in range(size):
        runs[:n] = mix(runs[:n] * np.uint64(3) + hashed[k:n + k])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashed))
    runs[left < size] = 0
    return runs, bounds


Template = tuple[str, int]


def find_notices(data: np.ndarray, offsets: np.ndarray, templates: Mapping[Template, np.ndarray], size: int,
                 containment: float) -> list[tuple[int, Template, float, int]]:
    """Document, template, share of the template's shingles found and word position.

    A template with m shingles is sought in windows that move on by at most a quarter of m and
    always hold a whole occurrence, so that at least half of the window's shingles belong to it.
    Every hash function is a band of one row: with 24 of them, an occurrence escapes with a
    probability of at most 2**-24, and one that holds 80 percent of a template with 5e-6.
    """
    runs, bounds = _runs(data, offsets, size)
    proposed: dict[Template, set[int]] = {name: set() for name in templates}
    layout = {}
    for name, own in templates.items():
        # Steps are powers of two, so that templates of similar length share their windows.
        step = 1 << max(0, (len(own) // 4).bit_length() - 1)
        layout[name] = step, -(-len(own) // step) + 1
    layouts = sorted(set(layout.values()))
    most = max(blocks for _, blocks in layouts)
    for factor, term in zip(_FACTORS, _TERMS):
        hashed = np.where(runs > 0, runs * factor + term, np.uint64(2**64 - 1))
        last = 0
        for step, blocks in layouts:
            if step != last:
                padded = np.full((-(-len(hashed) // step) + most) * step, 2**64 - 1, np.uint64)
                padded[:len(hashed)] = hashed
                parts = padded.reshape(-1, step).min(axis=1) if step > 1 else padded
                least, last, width = parts[:len(parts) - most].copy(), step, 1
            # Windows of more blocks extend those of fewer ones.
            for k in range(width, blocks):
                np.minimum(least, parts[k:k + len(least)], out=least)
            width = blocks
            wanted = {name: int((templates[name] * factor + term).min()) for name in templates if layout[name] == (step, blocks)}
            # One look at 16 bits of every minimum leaves few of them to compare with each template.
            likely = np.zeros(1 << 16, bool)
            likely[[v >> 48 for v in wanted.values()]] = True
            windows = np.flatnonzero(likely[least >> np.uint64(48)])
            for name, value in wanted.items():
                proposed[name].update(windows[least[windows] == np.uint64(value)].tolist())
    found = []
    for name, own in templates.items():
        step, blocks = layout[name]
        for window in proposed[name]:
            at = window * step
            part = runs[at:at + step * blocks]
            hits = np.flatnonzero(np.isin(part, own))
            for document in np.unique(np.searchsorted(bounds, at + hits, "right") - 1).tolist():
                inside = hits[(at + hits >= bounds[document]) & (at + hits < bounds[document + 1])]
                share = len(np.unique(part[inside])) / len(own)
                if share >= containment:
                    found.append((document, name, share, int(at + inside[0] - bounds[document])))
    return found


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    wordings: Mapping[str, Sequence[str]] | None = None, size: int = 5,
                    containment: float = 0.8) -> DataFrame:
    """``id_col, licence, containment, first_word`` for every licence stated in every whole text.

    One row per row of ``docs`` and licence.  A wording matches where one place holds
    ``containment`` of its shingles of ``size`` words; the wording with the most shingles found
    speaks for its licence, and ``first_word`` is its place.  Where wordings of several licences
    match at the same word, only the one with the most shingles counts.  Wordings need at least
    ``size`` words.  Null, blank and short texts give no rows.
    """
    templates = {}
    for licence, texts in (wordings or WORDINGS).items():
        for k, text in enumerate(texts):
            runs, _ = _runs(*utf8(pa.array([text])), size)
            templates[licence, k] = np.unique(runs[runs > 0])
            if not len(templates[licence, k]):
                raise ValueError(f"the wording {text!r} has fewer than {size} words")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            matches = [(document, at, round(share * len(templates[name])), name[0], share) for document, name, share, at in
                       find_notices(*utf8(batch.column("text")), templates, size, containment)]
            top: dict[tuple[int, int], int] = {}
            for document, at, found, _, _ in matches:
                top[document, at] = max(found, top.get((document, at), 0))
            # By document and licence: minus the shingles found, the first word, the share.
            best: dict[tuple[int, str], tuple[int, int, float]] = {}
            for document, at, found, licence, share in matches:
                if found == top[document, at]:
                    best[document, licence] = min(best.get((document, licence), (0, 0, 0.0)), (-found, at, share))
            at = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([d for d, _ in at], pa.int64())), pa.array([n for _, n in at], pa.string()),
                 pa.array([best[x][2] for x in at], pa.float64()), pa.array([best[x][1] for x in at], pa.int64())],
                [id_col, "licence", "containment", "first_word"])

    return rows.mapInArrow(scan, f"`{id_col}` {kind}, licence string, containment double, first_word long")
