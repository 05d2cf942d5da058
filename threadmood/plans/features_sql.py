"""DuckDB reference queries for the text and feature jobs."""

from threadmood.plans.corpus_sql import MERGE_LABEL_FILES
from threadmood.plans.inputs_sql import (
    CLEAN_ROWS,
    COMMENT_TEXTS,
    COMMENTS,
    CORPUS_TEXTS,
    DROPPED_WORDS,
    normalise_sql,
    tokenise_sql,
    utc_date_sql,
)


def _term_counts_sql(texts: str, key: str) -> str:
    return f"""
SELECT {key}, array_to_string(words[start : start + n_words - 1], ' ') AS term, n_words,
    count(*) AS tf
FROM (
    SELECT *, unnest(range(1, len(words) - n_words + 2)) AS start
    FROM (
        SELECT {key}, regexp_extract_all(normalised_text, '[a-z0-9]{{2,}}') AS words,
            unnest([1, 2, 3]) AS n_words
        FROM {texts}
    )
)
GROUP BY ALL
"""


def _vocabulary_sql(texts: str, key: str) -> str:
    return f"""
WITH fitted_on AS MATERIALIZED (FROM {texts})
SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS term_index, total_count, doc_count,
    1 + ln((1 + (SELECT count(*) FROM fitted_on)) / (1 + doc_count)) AS idf
FROM (
    SELECT term, sum(tf)::bigint AS total_count, count(*) AS doc_count
    FROM ({_term_counts_sql("fitted_on", key)})
    GROUP BY term
    ORDER BY total_count DESC, term
    LIMIT 10000
)
"""


def _tfidf_matrix_sql(texts: str, key: str) -> str:
    return f"""
WITH weighed AS (FROM {texts})
SELECT {key}, coalesce(term_index, -1) AS term_index, coalesce(term, '') AS term,
    coalesce(tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {key})), 0) AS weight
FROM weighed
LEFT JOIN (FROM ({_term_counts_sql("weighed", key)}) JOIN ({FIT_VOCABULARY}) USING (term)) USING ({key})
"""


NORMALISE_COMMENTS = f"SELECT comment_id, normalised_text FROM {COMMENT_TEXTS}"

TOKEN_OUTCOMES = f"""
SELECT token,
    CASE
        WHEN word IS NOT NULL THEN 'dropped' WHEN lemma IS NOT NULL THEN 'lemmatised' ELSE 'kept'
    END AS fate,
    if(word IS NULL, coalesce(lemma, token), NULL) AS becomes,
    count(*) AS n,
    count(DISTINCT comment_id) AS n_comments
FROM (SELECT comment_id, unnest({tokenise_sql("comment_text")}) AS token FROM {COMMENTS})
LEFT JOIN {DROPPED_WORDS} ON word = token
LEFT JOIN noun_lemmas ON word_form = token
GROUP BY ALL
"""

SUGGEST_LEMMAS = f"""
WITH lexicon AS (
    SELECT token, count(*) AS n
    FROM (SELECT unnest(string_split(normalised_text, ' ')) AS token FROM {COMMENT_TEXTS})
    WHERE regexp_full_match(token, '[a-z]+')
    GROUP BY token
),
endings (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
        ('men', 'man'), ('ies', 'y'), ('ves', 'f')
)
SELECT DISTINCT ON (form.token)
    form.token AS word_form, base.token AS lemma, form.n AS form_count, base.n AS lemma_count
FROM lexicon AS form
JOIN endings ON ends_with(form.token, plural)
JOIN lexicon AS base ON base.token = left(form.token, len(form.token) - len(plural)) || singular
WHERE form.token NOT IN (SELECT unnest([known.word_form, known.lemma]) FROM noun_lemmas AS known)
ORDER BY len(base.token), base.token
"""

COMMENT_TERM_COUNTS = _term_counts_sql(CORPUS_TEXTS, "row_id")

COLLECTED_TERM_COUNTS = _term_counts_sql(COMMENT_TEXTS, "comment_id")

FIT_VOCABULARY = _vocabulary_sql(CORPUS_TEXTS, "row_id")

BUILD_TFIDF_TRAINING_MATRIX = _tfidf_matrix_sql(CORPUS_TEXTS, "row_id")

VECTORISE_VIDEO_COMMENTS = (
    f"SELECT * EXCLUDE (term) FROM ({_tfidf_matrix_sql(COMMENT_TEXTS, 'comment_id')})"
)

SAVE_MODEL_INPUT_EXAMPLE = f"""
SELECT row_id, term_index, term, coalesce(weight, 0) AS weight
FROM (
    SELECT unnest((SELECT min(row_id, 5) FROM {CLEAN_ROWS})) AS row_id, term_index, term
    FROM ({FIT_VOCABULARY})
)
LEFT JOIN ({BUILD_TFIDF_TRAINING_MATRIX}) USING (row_id, term_index, term)
"""

GET_TOP_TERMS_PER_CLASS = f"""
SELECT category, term,
    (row_number() OVER (PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term))::int
        AS term_rank,
    mean_weight, n_rows
FROM (
    SELECT category, term, sum(weight) / class_size AS mean_weight, count(*) AS n_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS class_size FROM {CLEAN_ROWS})
    JOIN ({BUILD_TFIDF_TRAINING_MATRIX}) USING (row_id)
    WHERE term_index >= 0
    GROUP BY category, term, class_size
)
QUALIFY term_rank <= 10
"""

COMPUTE_VOCABULARY_COVERAGE_BY_MONTH = f"""
SELECT *, 100 * n_unknown / nullif(n_words, 0) AS unknown_pct
FROM (
    SELECT strftime({utc_date_sql("published_ts")}, '%Y-%m') AS month_label,
        count(DISTINCT comment_id) AS n_comments,
        n_comments - count(DISTINCT comment_id) FILTER (idf IS NOT NULL) AS n_zero_vectors,
        coalesce(sum(tf) FILTER (terms.n_words = 1), 0)::bigint AS n_words,
        coalesce(sum(tf) FILTER (terms.n_words = 1 AND idf IS NULL), 0)::bigint AS n_unknown,
        count(DISTINCT term) FILTER (terms.n_words = 1 AND idf IS NULL) AS n_distinct_unknown
    FROM {COMMENTS}
    LEFT JOIN ({COLLECTED_TERM_COUNTS}) AS terms USING (comment_id)
    LEFT JOIN ({FIT_VOCABULARY}) USING (term)
    WHERE published_ts IS NOT NULL
    GROUP BY month_label
)
"""

_MERGED_TEXTS = normalise_sql(
    f"(SELECT *, category || ':' || clean_comment AS pair FROM ({MERGE_LABEL_FILES}))",
    "pair",
    "clean_comment",
)

REFRESH_VOCABULARY = f"""
SELECT term,
    CASE WHEN before.idf IS NULL THEN 'added' WHEN after.idf IS NULL THEN 'removed' ELSE 'kept' END
        AS outcome,
    before.term_index AS old_index, before.idf AS old_idf,
    after.term_index AS new_index, after.idf AS new_idf
FROM ({FIT_VOCABULARY}) AS before
FULL JOIN ({_vocabulary_sql(_MERGED_TEXTS, "pair")}) AS after USING (term)
"""


def _known_terms_sql(texts: str, vocabulary: str) -> str:
    counts = _term_counts_sql(texts, "comment_id")
    return f"SELECT comment_id, term, tf FROM ({counts}) SEMI JOIN {vocabulary} USING (term)"


ADOPT_SUGGESTED_LEMMAS = f"""
WITH new_lemmas AS MATERIALIZED (
    FROM noun_lemmas UNION ALL SELECT word_form, lemma FROM ({SUGGEST_LEMMAS})
),
old_texts AS MATERIALIZED (FROM {COMMENT_TEXTS} WHERE comment_text IS NOT NULL),
new_texts AS MATERIALIZED (FROM {normalise_sql(COMMENTS, "comment_id", "comment_text", "new_lemmas")}),
new_corpus AS (FROM {normalise_sql(CLEAN_ROWS, "row_id", "clean_comment", "new_lemmas")}),
old_terms AS MATERIALIZED ({FIT_VOCABULARY}),
new_terms AS ({_vocabulary_sql("new_corpus", "row_id")}),
read_by_old AS (
    SELECT comment_id, count(was.tf) AS n_old_terms,
        count(*) FILTER (was.tf IS DISTINCT FROM became.tf) AS n_misread
    FROM ({_known_terms_sql("old_texts", "old_terms")}) AS was
    FULL JOIN ({_known_terms_sql("new_texts", "old_terms")}) AS became USING (comment_id, term)
    GROUP BY ALL
),
read_by_new AS (
    SELECT comment_id, count(*) AS n_new_terms
    FROM ({_known_terms_sql("new_texts", "new_terms")})
    GROUP BY ALL
)
SELECT comment_id, old_texts.normalised_text AS old_text, new_texts.normalised_text AS new_text,
    coalesce(n_old_terms, 0) AS n_old_terms, coalesce(n_new_terms, 0) AS n_new_terms,
    coalesce(n_misread, 0) AS n_misread
FROM old_texts
JOIN new_texts USING (comment_id)
LEFT JOIN read_by_old USING (comment_id)
LEFT JOIN read_by_new USING (comment_id)
"""
