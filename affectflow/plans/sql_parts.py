"""Shared fragments of the DuckDB reference SQL kept beside the jobs.

The reference SQL states, independently of the Spark plans, what several jobs
return; tests run it in DuckDB over the same tables (registered as views under
their names) and compare.
"""

from affectflow.constants import EMOTIONS, LEXICON_CATEGORIES

# Python's whitespace characters, as a DuckDB string expression.
PY_WHITESPACE_SQL = "||".join(
    f"chr({c})" for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
                          *range(8192, 8203), 8232, 8233, 8239, 8287, 12288])

LATEST_POSTS_CTE = (
    "latest AS (SELECT * FROM posts "
    "QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY revision DESC) = 1)"
)

LEXICON_CTE = "lex AS (SELECT DISTINCT word, category FROM emotion_lexicon WHERE association = 1)"

COUNTS_CTE = (
    "hits AS (SELECT t.post_id, l.category, count(*) AS n FROM "
    "(SELECT post_id, unnest(regexp_extract_all(coalesce(text, ''), '\\p{L}+')) AS word "
    "FROM latest) t JOIN lex l ON t.word = l.word GROUP BY ALL), "
    "counts AS (SELECT p.post_id, "
    + ", ".join(f"coalesce(sum(h.n) FILTER (WHERE h.category = '{c}'), 0)::BIGINT AS {c}"
                for c in LEXICON_CATEGORIES)
    + " FROM latest p LEFT JOIN hits h ON p.post_id = h.post_id GROUP BY p.post_id)"
)

_TOP = "greatest(" + ", ".join(EMOTIONS) + ")"
DOMINANT_CTE = (
    "dom AS (SELECT *, CASE WHEN " + _TOP + " = 0 THEN 'neutral' "
    + " ".join(f"WHEN {c} = {_TOP} THEN '{c}'" for c in EMOTIONS)
    + " END AS dominant_emotion FROM counts)"
)

_TOTAL = "(" + " + ".join(LEXICON_CATEGORIES) + ")"
SCORES_SELECT = ", ".join(
    f"CASE WHEN {_TOTAL} = 0 THEN 0.0 ELSE {c} / {_TOTAL} END AS {c}" for c in LEXICON_CATEGORIES)

WEAK_LABEL_CTES = ", ".join([LATEST_POSTS_CTE, LEXICON_CTE, COUNTS_CTE, DOMINANT_CTE])

EVAL_ROWS_CTE = (
    "ev AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY pred_id) = 1), "
    "rows_ AS (SELECT * FROM ev WHERE label IS NOT NULL AND prediction IS NOT NULL), "
    "cells AS (SELECT run_id, model, epoch, fold, label, prediction, count(*) AS n "
    "FROM rows_ GROUP BY ALL)"
)

PER_CLASS_CTE = (
    "roles AS (SELECT run_id, model, epoch, fold, label AS class, n AS support, 0 AS predicted, "
    "CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells "
    "UNION ALL SELECT run_id, model, epoch, fold, prediction, 0, n, 0 FROM cells), "
    "pc0 AS (SELECT run_id, model, epoch, fold, class, sum(support)::BIGINT AS support, "
    "sum(predicted)::BIGINT AS predicted, sum(tp)::BIGINT AS true_positives "
    "FROM roles GROUP BY ALL), "
    "pc1 AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE true_positives / predicted END "
    "AS precision, CASE WHEN support = 0 THEN 0.0 ELSE true_positives / support END AS recall "
    "FROM pc0), "
    "pc AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 "
    "ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pc1)"
)

AVERAGED_CTE = (
    "avgm AS (SELECT run_id, model, epoch, fold, sum(support)::BIGINT AS rows, "
    "avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro, "
    "sum(precision * support) / sum(support) AS precision_weighted, "
    "sum(recall * support) / sum(support) AS recall_weighted, "
    "sum(f1 * support) / sum(support) AS f1_weighted FROM pc GROUP BY ALL)"
)
