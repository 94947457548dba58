"""Operators on small invented documents, against plain-Python versions of what they promise."""

import hashlib
import os
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from affectflow.llm import (byte_bpe, licence_scan, near_duplicates, page_text, quality_rules, repeated_passages,
                            source_mix, token_files, toxicity)
from affectflow.llm.licence_texts import WORDINGS
from affectflow.llm.textarrays import SliceHash, utf8
from affectflow.session import job_dir

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, n_words string, size string, component_id int"


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


def rows() -> list[tuple]:
    base = sentence(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    passage = sentence(7, 150)
    texts = [base, base, near, None, "", "  \n ", "One two", "one TWO", "ab " * 30_000, sentence(2, 90) + " " + passage,
             passage + "\n" + sentence(3, 90), "é" * 500, "'s it's  a\tb 12½ 　 x!!", sentence(4, 2000), base]
    ids = [5, 9, 7, 8, None, 10, 11, 12, 13, 14, 15, 16, 17, 18, 5]
    return [(i, t, None if k % 5 == 4 else f"s{k % 3}", "en", 0, "clash", "clash", 1) for k, (i, t) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_link_what_full_sets_link(docs, none):
    def shingles(text):
        w = ["".join(c.lower() if c.isascii() else c for c in x) for x in words_of(text)]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    every = rows()
    sets = [shingles(r[1]) for r in every]
    group = list(range(len(every)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(every, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(every, sets, group))
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.without_near_duplicates(docs, percent=85)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sum(t is not None and "changed" in t or t == rows()[0][1] for t in texts) == 1
    assert sum(not words_of(t) for t in texts) == 3
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages_go_byte_by_byte(docs, none):
    every = [(r[1] or "").encode() for r in rows()]
    seen = Counter(t[i:i + 400] for t in every if len(t) < 20_000 for i in range(len(t) - 399))
    found = {}
    for r in repeated_passages.without_repeated_passages(docs).collect():
        found.setdefault((r.text or "").encode(), set()).add((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)))
    for text in every:
        gone = np.zeros(len(text) + 1, bool)
        if len(text) >= 20_000:
            gone[:len(text)] = True
        else:
            for i in range(len(text) - 399):
                if seen[text[i:i + 400]] > 1:
                    gone[i:i + 400] = True
        left = bytes(b for b, g in zip(text, gone) if not g)
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        assert found[text] == {(len(text), int(gone.sum()), runs, left)}
    assert repeated_passages.without_repeated_passages(none).count() == 0


def anchoring_phrase() -> str:
    """A phrase whose hash is so low that it anchors every window that holds it."""
    letters = np.random.default_rng(8).integers(97, 123, 200_000).astype(np.uint8)
    places = np.arange(len(letters) - repeated_passages.ANCHOR_BYTES)
    at = int(SliceHash(letters)(places, places + repeated_passages.ANCHOR_BYTES).argmin())
    return letters[at:at + repeated_passages.ANCHOR_BYTES].tobytes().decode()


@pytest.mark.parametrize("limit", [3_000, 2_000_000])
def test_windows_of_a_crowded_anchor_equal_a_scan_of_all(spark, monkeypatch, limit):
    phrase, draw = anchoring_phrase(), np.random.default_rng(3)
    texts = []
    for i in range(80):
        # Shared and own text on either side, cut at any distance from the phrase.
        ahead, behind = sentence(600 + i % 5, 100), sentence(700 + i % 7, 100)
        a, b = draw.integers(0, 400, 2)
        texts.append(sentence(800 + i, 50) + ahead[len(ahead) - a:] + phrase + behind[:b] + sentence(900 + i, 50))
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", limit)
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    kept = {r.doc_id: bytes(r.kept_bytes).decode() for r in found.collect()}
    for k, text in enumerate(texts):
        gone = {j for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert kept[k] == "".join(c for j, c in enumerate(text) if j not in gone)
    assert 10 < sum(kept[k] != t for k, t in enumerate(texts)) < 80


def test_unique_text_around_a_common_phrase_stays(spark, monkeypatch):
    phrase = anchoring_phrase()
    texts = [f"{sentence(100 + 2 * i, 150)} {phrase} {sentence(101 + 2 * i, 150)}" for i in range(60)]
    passage = sentence(500, 60) + phrase + sentence(501, 60)
    texts += [f"{sentence(k, 150)} {k}{passage}{k} {sentence(k + 10, 150)}" for k in (6, 7)]
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 5_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = repeated_passages.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
        removed = {r.doc_id: r.n_removed for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {i for i, n in removed.items() if n} == {60, 61}
    assert removed[60] == removed[61] == len(passage)


def test_quality_counts_and_verdicts(docs, none):
    found = quality_rules.quality_verdicts(docs).collect()
    assert len(found) == len(rows())
    for r in found:
        w = words_of(r.text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i:i + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert quality_rules.quality_verdicts(none).count() == 0


def test_lines_of_navigation_and_furniture_cost_a_document_its_place(spark):
    good = "\n".join(sentence(i, 30) for i in range(4))
    menu = "\n".join(" | ".join(sentence(i, 30).split()) for i in range(4))
    found = quality_rules.quality_verdicts(spark.createDataFrame([(1, good), (2, menu), (3, good + "\nAll rights reserved.")],
                                                                 "doc_id int, text string"))
    assert {r.doc_id: (r.kept, r.cleaned_text) for r in found.collect()} == {1: (True, good), 2: (False, ""), 3: (True, good)}


def test_sentences_may_run_over_lines_and_end_in_any_script(spark):
    wrapped = "\n\n".join("\n".join(textwrap.wrap(sentence(i, 90), 70)) for i in range(3))
    texts = [wrapped, *("\n".join(sentence(i, 30)[:-1] + stop for i in range(3)) for stop in "۔։።"), wrapped.replace(".", "")]
    found = quality_rules.quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: (r.kept, r.lost_chars) for r in found if r.doc_id < 4} == dict.fromkeys(range(4), (True, 0))
    assert [(r.kept, r.cleaned_text) for r in found if r.doc_id == 4] == [(False, "")]
    mixed = "Menu\nShop\n\nHe said\n'no.' \nImprint\n\nA new\nline."
    assert quality_rules.quality_verdicts(spark.createDataFrame([(mixed,)], "text string")).first().cleaned_text == (
        "He said\n'no.' \nA new\nline.")


def test_mix_meets_its_targets(docs, none):
    mixed = source_mix.mix_sources(docs)
    found = mixed.collect()
    assert sorted(map(repr, found)) == sorted(map(repr, source_mix.mix_sources(docs.repartition(5)).collect()))
    total = sum(len(words_of(r[1])) for r in rows())
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * source_mix.BLOCK_WORDS
    texts = source_mix.mixed_documents(docs).collect()
    assert sum(len(words_of(r.text)) for r in texts) == sum(r.taken for r in found)
    assert source_mix.mix_sources(none).count() == 0


def test_small_sources_meet_their_targets_over_many_shards(spark, monkeypatch):
    texts = [("small", sentence(i, 30)) for i in range(100)] + [("large", sentence(i, 1000)) for i in range(60)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id int, source string, text string")
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 600)
    for options in ({"weights": (20, 1), "share": 1.0}, {"weights": (1, 1), "share": 1.5}):
        found = source_mix.mix_sources(frame, **options).toPandas()
        for _, own in found.groupby("source"):
            assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2 * source_mix.BLOCK_WORDS
            assert (own["taken"] <= 2 * own["size"]).all()


def test_quotas_go_to_the_highest_quotients():
    votes = np.array([53_000.0, 24_000.0, 23_000.0, 0.0])
    expected = Counter(i for _, i in sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(200))[:37])
    assert source_mix.apportion(votes, 37).tolist() == [expected[i] for i in range(4)]


def test_byte_bpe_equals_the_public_encoder(docs, none):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.ByteBpe.load(ranks).ranks, special_tokens={})
    for r in byte_bpe.encode_documents(docs, ranks).collect():
        assert r.token_ids == public.encode_ordinary(r.text or "")
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(none, ranks).count() == 0
    draw = np.random.default_rng(0)
    parts = ["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "a", "B", "é", "1", "½", "!", " ", "\x1c", "\x85", "中", "😀", "\x00"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 25))) for _ in range(3000)]
    texts += ["".join(draw.choice(list(letters), n)) for letters in ("ab", "etaoinshrdlu", "a", "éß中") for n in (250, 3_000)]
    assert list(byte_bpe.ByteBpe.load(ranks).encode_batch(texts)) == [public.encode_ordinary(t) for t in texts]
    begun = time.monotonic()
    assert sum(map(len, byte_bpe.ByteBpe.load(ranks).encode_batch(["".join(draw.choice(list("etaoinshr"), 300_000))]))) > 50_000
    assert time.monotonic() - begun < 20


def test_token_files_return_every_document(spark, docs, none):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    path = job_dir(spark, "tokens")
    token_files.write_token_files(docs, path, definition, 2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(((r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "") for r in rows()))
    start = 0
    for r, (known, doc_id, _, text) in zip(found, expected, strict=True):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id if known else None, start, len(ids))
        assert np.frombuffer(r.token_bytes, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(none, path := job_dir(spark, "tokens"), definition, 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_licence_notices_are_found_in_any_place(spark, none):
    filler = sentence(5, 300)
    texts = [filler + " Licensed under the Apache License, Version 2.0. " + filler, "RELEASED under the MIT license", filler, None, "",
             "licensed under the GNU General Public License, version 3"]
    found = licence_scan.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.first_word) for r in found) == [(0, "Apache-2.0", 300), (1, "MIT", 0), (5, "GPL-3.0", 0)]
    assert licence_scan.licence_notices(none).count() == 0


def test_licence_wordings_equal_a_scan_of_every_place():
    """Every wording, whole and with words missing, is found exactly where enough of its shingles stand."""
    draw = np.random.default_rng(6)
    templates = {}
    for licence, texts in WORDINGS.items():
        for k, text in enumerate(texts):
            runs, _ = licence_scan._runs(*utf8(pa.array([text])), 5)
            templates[licence, k] = np.unique(runs[runs > 0])
    documents = [sentence(9, 40), ""]
    for texts in WORDINGS.values():
        for text in texts:
            words = text.split()
            some = [w for w in words if draw.random() > 0.02]
            documents += [sentence(1, 30) + " " + text.upper() + " " + sentence(2, 9), " ".join(some), " ".join(words[:len(words) // 2])]
    data, offsets = utf8(pa.array(documents))
    got = {(d, name) for d, name, _, _ in licence_scan.find_notices(data, offsets, templates, 5, 0.8)}
    runs, bounds = licence_scan._runs(data, offsets, 5)
    expected = {(d, name) for d in range(len(documents)) for name, own in templates.items()
                if len(np.intersect1d(runs[bounds[d]:bounds[d + 1]], own)) >= 0.8 * len(own)}
    assert got == expected and len({name for _, name in got}) == len(templates)


def test_page_text_keeps_the_article_alone(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
            "<div class='cookie-notice'>We use cookies, as you know.</div><article><h1>A&nbsp;title</h1><p>First, a long &amp; honest "
            "sentence\n with <b>bold</b> words.<br>More.<p>Short.</p><div class=comments><p>I disagree, strongly.</p></div></article>"
            "<aside>Other news.</aside><form>Name</form><footer>Imprint.</footer><script>x='</p>'</script>")
    frame = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id int, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(frame).collect()}
    text = "A title\nFirst, a long & honest sentence with bold words. More.\nShort."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_names_around_an_article_do_not_remove_it():
    body = "<p>First, a long and honest sentence.</p><p>Then, another one follows.</p>"
    text = "First, a long and honest sentence.\nThen, another one follows."
    for wrapper in ("content has-sidebar", "elementor-widget elementor-widget-theme-post-content", "no-comments"):
        assert page_text.main_text(f"<body><div class='{wrapper}'>{body}</div></body>") == text
    assert page_text.main_text(f"<div class='sidebar'><article>{body}</article></div>") == text
    others = "".join(f"<div class='{name}'><p>Other words, as usual.</p></div>" for name in (
        "cookie-notice", "site-footer", "social-share-buttons", "x related-posts", "main_menu", "widget"))
    comments = "<ol class='comment-list'><li><article><p>I disagree, strongly.</p></article></li></ol>"
    assert page_text.main_text(f"<body>{others}<div>{body}</div>{comments}</body>") == text


@pytest.mark.parametrize("section", ["article", "div"])
def test_long_lists_and_tables_stay_with_their_section(section):
    prose = [", ".join(sentence(10 * i + k, 16)[:-1] for k in range(6)) + "." for i in range(8)]
    items = [f"item {i} of a long list" for i in range(60)]
    cells = [f"cell {i}" for i in range(90)]
    links = "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(40))
    page = (f"<body><div><ul>{links}</ul></div><{section}>" + "".join(f"<p>{p}</p>" for p in prose)
            + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul><table>"
            + "".join(f"<tr><td>{x}</td></tr>" for x in cells) + f"</table></{section}></body>")
    assert page_text.main_text(page).split("\n") == prose + items + cells
    long = " ".join(prose * 300)
    assert page_text.main_text(page.replace("<table>", f"<pre>{long}</pre><table>")).split("\n") == prose + items + [long] + cells


def test_toxicity_is_learned_and_ignores_other_columns(spark):
    # Invented labels: documents with the word "grumph" count as toxic.
    draw = np.random.default_rng(3)
    toxic = draw.random(700) < 0.3
    texts = [sentence(i, 40) + (" You grumph, " + sentence(i + 1, 5) if t else "") for i, t in enumerate(toxic)]
    net = toxicity.train(texts[:500], toxic[:500].astype(int), ["en"] * 500)
    frame = spark.createDataFrame([(i, t, "en", 9.0) for i, t in enumerate([*texts[500:], None, ""])],
                                  "doc_id int, text string, lang string, score double")
    found = sorted(toxicity.toxicity_scores(frame, net).collect(), key=lambda r: r.doc_id)
    assert np.mean([r.predicted == t for r, t in zip(found, toxic[500:])]) > 0.97
    assert found[-1].score == found[-2].score < 0.5
    other = toxicity.toxicity_scores(frame.withColumn("lang", F.lit(None).cast("string")), net).collect()
    assert sorted(r.score for r in other) == sorted(r.score for r in found)


def test_toxicity_is_learned_from_every_label(spark, monkeypatch):
    # Invented labels: documents with the word "grumph" count as toxic.
    monkeypatch.setattr(toxicity, "TASK_ROWS", 6000)
    learned = []
    learn = toxicity._epoch
    monkeypatch.setattr(toxicity, "_epoch", lambda rows, *a: learned.append(rows.count()) or learn(rows, *a))
    docs = spark.range(12000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(
        F.lit("plain words stand here and "), F.when(F.col("id") % 3 == 0, F.lit("grumph")).otherwise(F.lit("friend"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    net = toxicity.fit_toxicity(docs, labels, epochs=3)
    assert len(set(learned)) == 1 and 9000 < learned[0] < 10200
    found = toxicity.toxicity_scores(docs, net).join(labels, "doc_id").where("predicted <> toxic or flagged <> (toxic = 1)")
    assert found.count() == 0


def test_wordwise_ids_equal_the_library_on_mixed_white_space():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list("  \n\t\xa0\u2003\x1c\x85ab.'s1"), n)) for n in draw.integers(0, 12, 6000)]
    plain = Tokenizer.from_str(definition)
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert list(token_files.WordwiseTokenizer(definition).encode_batch(texts)) == expected


def test_toxicity_of_a_text_does_not_depend_on_its_batch():
    """Every score equals that of plain loops over the words, windows and filters of the text alone."""
    net = toxicity.ToxicityNet.fresh(3)
    texts = ["", "one", "one two", sentence(1, 30), "  .", "two", sentence(2, 3), "zz"]
    batch = toxicity.hashed_words(*utf8(pa.array(texts)))
    together = net.score(*batch)
    for text, score in zip(texts, together):
        ids, bounds = toxicity.hashed_words(*utf8(pa.array([text])))
        assert net.score(ids, bounds)[0] == score
        words = [*ids[:len(text.replace(".", " ").split())].tolist(), 0, 0, 0]
        most = []
        for kernel in net.filters:
            windows = [sum(net.vectors[words[i + j]] @ kernel[j] for j in range(len(kernel))) for i in range(len(words) - 2)]
            most += np.max(windows, axis=0).tolist()
        plain = 1 / (1 + np.exp(-(np.maximum(np.array(most) + net.bias, 0) @ net.output + net.intercept)))
        assert abs(plain - score) < 1e-6


def test_page_text_of_wrapped_pages_formulas_and_deep_trees():
    prose = [f"Paragraph {i} has words, marks, and sentences. It goes on for a while; then it ends." for i in range(5)]
    body = "".join(f"<p>{p}</p>" for p in prose)
    form = "<form><p>Name, please:</p><input><button>Send</button></form>"
    text = "\n".join(prose)
    assert page_text.main_text(f"<body><form id=page>{body}</form></body>") == text
    assert page_text.main_text(f"<body><form id=page><article>{body}</article></form></body>") == text
    assert page_text.main_text(f"<body><div>{body}{form}</div></body>") == text
    assert page_text.main_text(f"<article>{form}{body}</article>") == text
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    icon = "<svg><g><text>icon</text></g></svg><script>var p;</script>"
    assert page_text.main_text(f"<p>So {formula}, and{icon} that is all.</p>") == "So x=2, and that is all."
    start = time.process_time()
    assert page_text.main_text("<div>x" * 20000 + body).endswith(text)
    assert time.process_time() - start < 10
