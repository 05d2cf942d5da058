"""DuckDB reference queries for the corpus jobs."""

from threadmood.plans.inputs_sql import (
    CLASSES,
    CLEAN_ROWS,
    CORPUS_TEXTS,
    IS_USABLE,
    NULL_TOKENS,
    WHITE_SPACE,
    class_counts_sql,
    word_clouds_sql,
)

GET_INGEST_DROP_REASONS = f"""
WITH sorted AS (
    SELECT row_id, CASE
        WHEN clean_comment IS NULL OR clean_comment IN {NULL_TOKENS} THEN 'null_text'
        WHEN category IS NULL THEN 'null_category'
        WHEN category NOT IN (-1, 0, 1) THEN 'stray_category'
        WHEN row_id > min(row_id) OVER (PARTITION BY clean_comment, category) THEN 'duplicate'
        WHEN regexp_full_match(clean_comment, '[{WHITE_SPACE}]*') THEN 'blank'
        ELSE 'kept'
    END AS reason
    FROM labelled_comments
)
SELECT reason, count(row_id) AS n, 100 * n / (SELECT greatest(count(*), 1) FROM sorted) AS pct
FROM unnest(
    ['null_text', 'null_category', 'stray_category', 'duplicate', 'blank', 'kept']
) AS reasons (reason)
LEFT JOIN sorted USING (reason)
GROUP BY reason
"""

ROUND_TRIP_LABELLED_CSV = f"""
SELECT row_id, if(clean_comment NOT IN {NULL_TOKENS}, clean_comment, '') AS clean_comment, category
FROM labelled_comments
"""

COMPUTE_BALANCED_CLASS_WEIGHTS = f"""
SELECT *, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM (SELECT category, count(*) AS n_rows FROM {CLEAN_ROWS} GROUP BY category)
"""

HASH_SPLIT = f"SELECT row_id, category, split FROM {CLEAN_ROWS}"

SPLIT_CLASS_BALANCE = f"""
SELECT split, category, n_rows,
    100 * n_rows / greatest(sum(n_rows) OVER (PARTITION BY split), 1) AS pct, n_emptied
FROM (
    SELECT split, category, count(row_id) AS n_rows,
        count(*) FILTER (normalised_text = '') AS n_emptied
    FROM (SELECT unnest(['train', 'test']) AS split, class AS category FROM {CLASSES})
    LEFT JOIN {CORPUS_TEXTS} USING (split, category)
    GROUP BY split, category
)
"""

SPLIT_LEAKAGE_AUDIT = f"""
SELECT normalised_text,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'test' AND is_trained) AS n_test_same_label
FROM (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY normalised_text, category) AS is_trained
    FROM {CORPUS_TEXTS}
)
WHERE normalised_text <> ''
GROUP BY normalised_text
HAVING n_train > 0 AND n_test > 0
"""

FIND_CONFLICTING_LABELS = f"""
SELECT normalised_text, {class_counts_sql("category")},
    CASE
        WHEN n_negative > greatest(n_neutral, n_positive) THEN -1
        WHEN n_neutral > greatest(n_negative, n_positive) THEN 0
        WHEN n_positive > greatest(n_negative, n_neutral) THEN 1
    END AS majority,
    min(row_id) AS first_row_id
FROM {CORPUS_TEXTS}
GROUP BY normalised_text
HAVING count(DISTINCT category) > 1
"""

BUILD_WORD_CLOUD_BY_CLASS = word_clouds_sql(CORPUS_TEXTS, "category")

# Matches one field and its terminator. The count of preceding line terminators is its record number.
_CSV_FIELD_PATTERN = r"""'(?:"((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|$)'"""

_CSV_RECORDS = rf"""(
    WITH listed AS (
        SELECT file_id, regexp_extract_all(csv_text || chr(13) || chr(10), {_CSV_FIELD_PATTERN}) AS found
        FROM label_files
    ),
    cells AS (
        SELECT file_id, unnest(found) AS written, generate_subscripts(found, 1) AS place FROM listed
    ),
    numbered AS (
        SELECT *,
            replace(regexp_extract(written, {_CSV_FIELD_PATTERN}, 1), '""', '"')
                || regexp_extract(written, {_CSV_FIELD_PATTERN}, 2) AS content,
            count(*) FILTER (ends_with(written, chr(10))) OVER (
                PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS record_no
        FROM cells
    )
    SELECT file_id, list(content ORDER BY place) AS cells
    FROM numbered
    WHERE record_no > 0
    GROUP BY file_id, record_no
    HAVING NOT bool_and(regexp_full_match(written, '(\r?\n)?'))
)"""

VALIDATE_LABEL_FILES = rf"""
SELECT file_id,
    CASE
        WHEN csv_text = '' THEN 'empty'
        WHEN regexp_split_to_array(csv_text, '\r?\n')[1] <> 'clean_comment,category'
            THEN 'bad_header'
        WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'cut_off'
        WHEN found IS NULL THEN 'no_records'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', found, NULL) AS n_records,
    if(verdict = 'ok', malformed, NULL) AS n_malformed
FROM label_files
LEFT JOIN (
    SELECT file_id, count(*) AS found, count(*) FILTER (len(cells) <> 2) AS malformed
    FROM {_CSV_RECORDS}
    GROUP BY file_id
) USING (file_id)
"""

READ_LABEL_FILES = rf"""
SELECT file_id,
    if(cells[1] IN {NULL_TOKENS}, NULL, cells[1]) AS clean_comment,
    if(regexp_full_match(cells[2], '-?[0-9]{{1,9}}(\.0)?'), cells[2]::double::int, NULL) AS category
FROM {_CSV_RECORDS} JOIN ({VALIDATE_LABEL_FILES}) USING (file_id)
WHERE verdict = 'ok' AND len(cells) = 2
"""

MERGE_LABEL_FILES = f"""
SELECT DISTINCT ON (clean_comment, category) clean_comment, category, file_id AS first_file_id
FROM (
    FROM {CLEAN_ROWS}
    UNION ALL BY NAME
    SELECT file_id, received_at, clean_comment, category
    FROM ({READ_LABEL_FILES}) JOIN label_files USING (file_id)
)
WHERE {IS_USABLE}
ORDER BY received_at NULLS FIRST, file_id
"""
