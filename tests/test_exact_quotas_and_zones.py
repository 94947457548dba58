"""Quotas of very large classes, and jobs whose dates must not follow the session's time zone."""

import os

import pytest

from affectflow.ml.subwords import encode_subwords
from affectflow.operators.splits import class_quotas
from affectflow.plans import ingest_jobs
from affectflow.session import job_dir, write_mode


def test_quotas_stay_exact_for_billions_of_rows(spark):
    counts = spark.createDataFrame([("a", 9_000_000_001), ("b", 7_000_000_003)], "label string, n_c long")
    got = {r.label: r.test_quota for r in class_quotas(counts, "label").collect()}
    total, share = 16_000_000_004, 3_200_000_001
    assert sum(got.values()) == share
    assert all(abs(got[k] - share * n / total) < 1 for k, n in (("a", 9_000_000_001), ("b", 7_000_000_003)))


@pytest.mark.parametrize("job", [ingest_jobs.late_post_report,
                                 ingest_jobs.upsert_post_revisions])
def test_dates_are_utc_in_every_session(spark, sf0001, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            results.append(sorted(map(repr, job(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1]


def test_word_by_word_ids_equal_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    # Made-up texts with odd white space, characters and lengths.
    texts = [None, "", " \n\t", "I'll say it's FINE,  won't it?", "a\xa0b\u3000c\x85d", "Cafe\u0301 \ufb01n 12,5% \U0001f600\U0001f600 ok",
             "many words " * 300, "x" * 900, "one one two"]
    found = encode_subwords(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text", definition).collect()
    library = tokenizers.Tokenizer.from_str(definition)
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.id] or "").ids[:128]
        assert r.input_ids == ids + [0] * (128 - len(ids))
        assert r.attention_mask == [1] * len(ids) + [0] * (128 - len(ids))


def test_each_call_has_its_own_folder_and_only_own_output_is_replaced(spark):
    first, second = job_dir(spark, "x"), job_dir(spark, "x")
    assert first != second
    assert [write_mode(spark, first), write_mode(spark, first)] == ["errorifexists", "overwrite"]
