"""Small hand-made cases with known answers for the core operators.

All rows here are invented for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from affectflow.constants import LEXICON_CATEGORIES
from affectflow.functions import text as tx
from affectflow.operators import features as fx
from affectflow.operators import lexicon as lx
from affectflow.operators import metrics as mx
from affectflow.operators import splits as sp
from affectflow.operators.cleaning import preprocess_tokens


def one_col(spark, values, name="text"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} string")


CLEANING = [
    ("Wow!!! I can't believe this 😱 Visit https://example.com #amazing <b>this</b> is AMAZING",
     None, None),
    ("good<br>day", "goodday", "goodday"),
    ("good😱day", "good day", "goodday"),
    ("good🤔day", "good day", "good day"),
    ('<a href="http://x.y">link</a> end', "a href end", "a href end"),
    ("café 42", "caf", "caf"),
    ("a<b\nc>d", "a b c d", "a b c d"),
    ("1 < 2 and 3 > 2 ok", "ok", "ok"),
    ("awww.so cute", "a cute", "a cute"),
    ("!!!", "", ""),
]


def test_remove_noise_cases(spark):
    df = one_col(spark, [c[0] for c in CLEANING]).select(
        "id", tx.remove_noise(tx.normalize_text("text")).alias("a"),
        tx.remove_noise(tx.normalize_text("text"), True).alias("b"))
    got = {r["id"]: (r["a"], r["b"]) for r in df.collect()}
    for i, (_, a, b) in enumerate(CLEANING):
        if a is not None:
            assert got[i] == (a, b), CLEANING[i][0]
    assert got[0][0] == "wow i can t believe this visit amazing this is amazing"


def test_nfkc_and_strip(spark):
    df = one_col(spark, ["ﬁne", "ＡＢ", "X™", "  pad \n", None])
    got = [r[0] for r in df.orderBy("id").select(tx.normalize_text("text")).collect()]
    assert got == ["fine", "ab", "xTM", "pad", ""]
    prepared = [r[0] for r in df.orderBy("id").select(tx.prepare_text("text")).collect()]
    assert prepared[3] == "pad" and prepared[4] == ""


def test_url_and_tag_edges(spark):
    df = one_col(spark, ["see http", "x www.a.b\ty", "a <b\n c> d", "1 < 2 and 3 > 2 ok"])
    rows = df.orderBy("id").select(tx.strip_html_tags(tx.strip_urls("text"))).collect()
    assert [r[0] for r in rows] == ["see http", "x \ty", "a <b\n c> d", "1  2 ok"]


def test_tokenize_keeps_everything_but_whitespace(spark):
    text = "Hi, you're 2 cool!! 🇫🇷 été_x"
    df = one_col(spark, [text]).select(tx.word_tokens("text").alias("t"))
    toks = df.first()["t"]
    assert "".join(toks) == "".join(text.split())
    assert toks[:4] == ["Hi", ",", "you", "'"]
    assert "🇫" in toks and "🇷" in toks


def lexicon_pairs(spark):
    rows = [("glad", "joy"), ("glad", "positive"), ("grim", "fear"), ("grim", "sadness"),
            ("grim", "negative"), ("fine", "positive"), ("glad", "joy")]
    return spark.createDataFrame(rows, "word string, category string").distinct()


def test_emotion_scores_and_dominant(spark):
    docs = one_col(spark, ["glad glad grim", "grim", "not glad", "fine", "Glad", "", None])
    feats = lx.emotion_features(docs.withColumnRenamed("id", "post_id"), lexicon_pairs(spark))
    got = {r["post_id"]: r for r in feats.collect()}
    assert got[0]["joy"] == pytest.approx(2 / 7) and got[0]["fear"] == pytest.approx(1 / 7)
    assert got[0]["dominant_emotion"] == "joy"
    assert got[1]["dominant_emotion"] == "fear"
    assert got[2]["joy"] == pytest.approx(0.5)
    assert got[3]["positive"] == 1.0 and got[3]["dominant_emotion"] == "neutral"
    for i in (4, 5, 6):
        assert got[i]["dominant_emotion"] == "neutral"
        assert all(got[i][c] == 0.0 for c in LEXICON_CATEGORIES)
    for r in got.values():
        total = sum(r[c] for c in LEXICON_CATEGORIES)
        assert total == pytest.approx(1.0) or total == 0.0


def test_tfidf_fixture(spark):
    docs = one_col(spark, ["aa aa bb", "aa cc", "bb", ""]).withColumnRenamed("id", "doc")
    toks = F.expr(fx.term_tokens_sql("text"))
    uni = docs.select("doc", F.explode(toks).alias("term")).groupBy("doc", "term").count()
    vocab, n = fx.fit_vocabulary(docs.withColumn("text", F.regexp_replace("text", " ", "\u0001")),
                                 "text", 5000, None, None)
    # Unigram-only vocabulary for the worked example.
    stats = docs.select(F.explode(F.array_distinct(toks)).alias("term")).groupBy("term").count()
    idf = {r["term"]: math.log(5 / (1 + r["count"])) + 1 for r in stats.collect()}
    assert idf["aa"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["cc"] == pytest.approx(1.916291, abs=1e-6)
    vframe = spark.createDataFrame([(t, i, idf[t]) for i, t in enumerate(["aa", "bb", "cc"])],
                                   "term string, term_index int, idf double")
    plain = {(r["doc"], r["term"]): r["weight"] for r in
             fx.tfidf_long(uni, vframe, "doc", sublinear=False).collect()}
    assert plain[(0, "aa")] == pytest.approx(0.8944, abs=1e-4)
    assert plain[(1, "cc")] == pytest.approx(0.7853, abs=1e-4)
    sub = {(r["doc"], r["term"]): r["weight"] for r in
           fx.tfidf_long(uni, vframe, "doc", sublinear=True).collect()}
    assert sub[(0, "aa")] == pytest.approx(0.8610, abs=1e-4)
    assert sub[(0, "bb")] == pytest.approx(0.5085, abs=1e-4)
    assert not any(k[0] == 3 for k in sub)


def test_mean_vectors(spark):
    docs = spark.createDataFrame([(1, ["aa", "aa", "bb", "zz"]), (2, ["zz"]), (3, [])],
                                 "doc long, tokens array<string>")
    vecs = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0])],
                                 "word string, vector array<float>")
    got = {r["doc"]: (r["embedding"], r["known_tokens"])
           for r in fx.mean_vectors(docs, "doc", "tokens", vecs, 2).collect()}
    assert got[1][0] == pytest.approx([2 / 3, 1.0]) and got[1][1] == 3
    assert got[2] == ([0.0, 0.0], 0) and got[3] == ([0.0, 0.0], 0)

    # Columns carried through the per-key mean keep their value, NULL included.
    labelled = docs.withColumn("label", F.when(F.col("doc") < 3, F.concat(F.lit("c"), "doc")))
    out = fx.mean_vectors(labelled, "doc", "tokens", vecs, 2, carry=["label"])
    assert out.columns == ["doc", "label", "embedding", "known_tokens"]
    assert {r["doc"]: r["label"] for r in out.collect()} == {1: "c1", 2: "c2", 3: None}


def test_metrics_fixture(spark):
    pairs = list(zip("aaabbc", "aabbda"))
    df = spark.createDataFrame([("g", a, p) for a, p in pairs], "g string, label string, prediction string")
    cells = mx.confusion_cells(df, ["g"])
    acc = mx.accuracy(cells, ["g"]).first()
    assert acc["accuracy"] == 0.5
    pc = {r["class"]: r for r in mx.per_class_metrics(cells, ["g"]).collect()}
    assert pc["a"]["f1"] == pytest.approx(2 / 3) and pc["b"]["f1"] == pytest.approx(0.5)
    assert pc["c"]["f1"] == 0.0 and pc["d"]["f1"] == 0.0
    avg = mx.averaged_metrics(mx.per_class_metrics(cells, ["g"]), ["g"]).first()
    assert avg["f1_macro"] == pytest.approx(0.291667, abs=1e-6)
    assert avg["f1_weighted"] == pytest.approx(0.5)
    bundle = mx.evaluation_bundle(cells, ["g"]).first()
    assert bundle["classes"] == ["a", "b", "c"]
    assert sum(map(sum, bundle["confusion_matrix"])) == 5
    union = mx.confusion_matrix(cells, ["g"]).agg(F.sum("n")).first()[0]
    assert union == 6


def test_balanced_weights_fixture(spark):
    from affectflow.operators.labels import balanced_class_weights
    rows = [("x",)] * 3 + [("y",)] * 2 + [("z",)]
    w = {r["c"]: r["weight"] for r in
         balanced_class_weights(spark.createDataFrame(rows, "c string"), ["c"]).collect()}
    assert w == pytest.approx({"x": 2 / 3, "y": 1.0, "z": 2.0})


def test_stratified_quota_fixture(spark):
    rows = [(i, "p") for i in range(11)] + [(100 + i, "q") for i in range(7)] + \
        [(200 + i, "r") for i in range(3)]
    df = spark.createDataFrame(rows, "k long, c string")
    out = sp.stratified_split(df, "c", "k")
    tests = {r["c"]: r["n"] for r in out.where("split = 'test'").groupBy("c").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert tests == {"p": 2, "q": 2, "r": 1}
    again = sp.stratified_split(df.repartition(5), "c", "k")
    assert sorted(map(tuple, out.orderBy("k").collect())) == sorted(map(tuple, again.orderBy("k").collect()))


def test_single_row_class_is_an_error(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "k long, c string")
    with pytest.raises(ValueError):
        sp.stratified_split(df, "c", "k")


def test_kfold_balance(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(23)], "k long, c string")
    folds = sp.stratified_kfold(df, "c", "k", 5).groupBy("c", "fold").count().collect()
    for c in "ab":
        sizes = [r["count"] for r in folds if r["c"] == c]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_seeded_shuffle_positions(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "k long")
    pos = sp.seeded_shuffle(df, "k").collect()
    assert sorted(r["position"] for r in pos) == list(range(50))
    assert [r["k"] for r in sorted(pos, key=lambda r: r["position"])] != list(range(50))


def test_paired_significance_fixture(spark):
    a = [.80, .82, .78, .85, .81]
    b = [.75, .80, .77, .79, .78]
    rows = [("r", "m1", i, x) for i, x in enumerate(a)] + [("r", "m2", i, x) for i, x in enumerate(b)]
    df = spark.createDataFrame(rows, "run_id string, model string, fold int, f1_macro double")
    r = mx.paired_significance(df, ["run_id"]).first()
    assert r["t_statistic"] == pytest.approx(3.666314, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.021461, abs=1e-6)
    assert r["cohens_d"] == pytest.approx(1.639626, abs=1e-6)
    assert r["std_a"] == pytest.approx(0.023152, abs=1e-6)
    assert r["significant"] and r["winner"] == "m1"


def test_preprocess_tokens_lemmas_and_stop_words(spark):
    docs = spark.createDataFrame([(1, "The cats RUNNING running, the end"), (2, None)],
                                 "post_id long, text string")
    lemmas = spark.createDataFrame([("running", "run"), ("cats", "cat")], "word string, lemma string")
    stops = spark.createDataFrame([("the",), ("The",), ("end",)], "word string")
    out = {r["post_id"]: (r["tokens"], r["keep"]) for r in preprocess_tokens(
        docs, lemmas, stops, keep_stop_col="keep").collect()}
    assert out[1] == (["cat", "run", "run"], ["the", "cat", "run", "run", "the", "end"])
    assert out[2] == ([], [])


def test_csv_round_trip(spark, tmp_path):
    from affectflow.sources.csv_io import read_corpus_csv, write_processed_csv
    # Made-up rows: quotes, line breaks inside a field, padding, an empty text and none at all.
    rows = [(1, '  say "hi"\nthen go  ', ["say", "hi"]), (2, "", []), (3, "plain", ["plain"]), (4, None, []),
            (5, "a\r\nb\\", []), (6, '"', []), (7, "nan", []), (8, "x\r", []), (9, "\\\"", []), (10, " ", [])]
    df = spark.createDataFrame(rows, "doc_id long, text string, processed array<string>")
    path = str(tmp_path / "csv")
    write_processed_csv(df, path)
    back = read_corpus_csv(spark, path, "doc_id long, text string, processed string")
    got = {r["doc_id"]: (r["text"], r["processed"]) for r in back.collect()}
    assert {k: text for k, (text, _) in got.items()} == {k: text for k, text, _ in rows}
    assert got[1][1] == '["say","hi"]' and got[2][1] == "[]"


def test_tokens_carry_other_columns_once(spark):
    from affectflow.operators.regroup import carried, exploded
    df = spark.createDataFrame([(1, ["a", "b", "c"], "long text"), (2, [], "other"), (3, None, None)],
                               "k long, tokens array<string>, text string")
    rows = exploded(df, "k", "tokens", "token", ["text"])
    assert rows.where("text is not null").count() == 2 and rows.count() == 5
    back = rows.groupBy("k").agg(*carried(["text"]), F.count("token").alias("n"))
    assert sorted(map(tuple, back.collect())) == [(1, "long text", 3), (2, "other", 0), (3, None, 0)]


def test_broadcast_check_counts_bytes_not_only_rows(spark):
    from affectflow.operators.sizing import broadcast_if_small, estimated_row_bytes

    # 50 rows of 100-float vectors (about 400 bytes each) plus one NULL vector.
    rows = [(f"w{i}", [float(i)] * 100) for i in range(50)] + [("nil", None)]
    df = spark.createDataFrame(rows, "word string, vector array<float>")
    total = df.agg(F.sum(estimated_row_bytes(df))).first()[0]
    assert 50 * 400 < total < 50 * 500 + 1000

    # The table comes back unchanged when it is too large to broadcast.
    assert broadcast_if_small(df) is not df
    assert broadcast_if_small(df, max_bytes=10_000) is df
    assert broadcast_if_small(df, max_rows=10) is df


def test_vectors_count_by_their_length(spark):
    """A wide vector column must not slip through the size check of a broadcast."""
    from affectflow.operators.sizing import estimated_row_bytes
    df = spark.createDataFrame([([1.0] * 300,)], "v array<double>").select(array_to_vector("v").alias("v"))
    assert df.select(estimated_row_bytes(df)).first()[0] > 2400
