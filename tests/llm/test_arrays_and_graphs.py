"""Suffix arrays, the id coder, connected components and vector search against direct versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from affectflow.llm import vector_graph
from affectflow.llm.components import connected_components
from affectflow.llm.id_coder import decode_ids, encode_ids
from affectflow.llm.suffix_arrays import common_prefixes, suffix_array
from affectflow.llm.vector_graph import nearest_neighbours


def test_suffix_arrays_and_prefixes():
    draw = np.random.default_rng(0)
    for _ in range(300):
        symbols = np.append(draw.integers(1, draw.integers(2, 7), draw.integers(0, 60)), 0)
        text = symbols.tolist()
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(symbols).tolist() == order
        shared = [0] + [next(k for k in range(len(text)) if text[a + k] != text[b + k]) for a, b in zip(order, order[1:])]
        assert common_prefixes(symbols, np.array(order)).tolist() == shared


def test_id_blocks_round_trip_and_notice_damage():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 127, 5000, 70_000):
        ids = np.minimum(draw.zipf(1.3, n), 50_256).astype(np.uint32)
        block = encode_ids(ids, 50_257)
        assert (decode_ids(block) == ids).all()
    assert len(block) < 2 * n
    damaged = bytearray(block)
    damaged[-40_000] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(damaged))
    with pytest.raises(ValueError):
        encode_ids(np.array([7]), 5)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (3, 2), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shard, queries", [(8192, 16384), (300, 20)])
def test_vector_search_finds_the_nearest(spark, monkeypatch, shard, queries):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_graph, "TASK_QUERIES", queries)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[200:260] = vectors[200]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up rows that take no part.
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16), (5004, [1.0])]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21))
        assert np.allclose(part["score"], scores[part["vec_id"]])
        hits += len(set(order) & set(part["vec_id"]))
    assert found["query_id"].nunique() == 75
    assert hits >= 0.95 * 20 * 75
    assert nearest_neighbours(frame.where("vec_id < 0"), frame).count() == 0
    few = frame.where(F.col("vec_id") < 3)
    assert nearest_neighbours(few, few).count() == 6


def test_odd_vectors_do_not_spoil_the_search(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 10_000
    # The last row is made up to be longer than all others.
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, [1.0] * 17)],
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id % 30 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        order = [i for i in np.argsort(-(vectors @ vectors[query])) if i != query][:20]
        assert (7 in order) == (7 in set(part["vec_id"]))
        hits += len(set(order) & set(part["vec_id"]))
    assert hits >= 0.95 * 20 * 100
