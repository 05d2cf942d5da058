"""DuckDB fragments that the SQL statements of several jobs share.

They restate each rule on their own, without the package's constants, so that a slip in one of the
two shows up as a difference.
"""

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\pZ"
VIEWER_WHITE_SPACE = r"\t-\r\pZ\x{FEFF}"

# Cell values that CSV exports use for a missing value.
NULL_TOKENS = """(
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
    'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

CLASSES = "(VALUES (-1, 'Negative'), (0, 'Neutral'), (1, 'Positive')) AS classes (class, label)"

DROPPED_WORDS = (
    "(FROM stop_words WHERE word NOT IN ('not', 'but', 'however', 'no', 'yet'))"
)


def parse_timestamp_sql(text: str) -> str:
    """The instant that a valid time names, else null."""
    return rf"""CASE WHEN regexp_full_match(
        {text}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    ) THEN try_cast({text} AS timestamptz) END"""


def utc_date_sql(moment: str) -> str:
    """The UTC date of an instant."""
    return f"timezone('UTC', {moment})::date"


def rounded_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """An exact ratio rounded with halves away from zero."""
    scale = 10**places
    units = f"(2 * {scale} * abs({numerator})::hugeint + {denominator}) // (2 * {denominator})"
    return f"(sign({numerator}) * ({units}) / {scale})"


def class_counts_sql(sentiment: str) -> str:
    """The three class count columns of a group."""
    return f"""
        count(*) FILTER ({sentiment} = -1) AS n_negative,
        count(*) FILTER ({sentiment} = 0) AS n_neutral,
        count(*) FILTER ({sentiment} = 1) AS n_positive"""


def tokenise_sql(text: str) -> str:
    """The list of a raw text's tokens."""
    kept = f"regexp_replace(lower({text}), '[^a-z0-9!?.,{WHITE_SPACE}]', '', 'g')"
    return f"regexp_extract_all({kept}, '[a-z0-9!?.,]+')"


def normalise_sql(rows: str, key: str, text: str, lemmas: str = "noun_lemmas") -> str:
    """A relation with ``normalised_text`` added."""
    return f"""(
    WITH raw AS (FROM {rows}),
    listed AS (SELECT {key}, {tokenise_sql(text)} AS found FROM raw),
    placed AS (
        SELECT {key}, unnest(found) AS token, generate_subscripts(found, 1) AS place FROM listed
    ),
    joined AS (
        SELECT {key}, string_agg(coalesce(lemma, token), ' ' ORDER BY place) AS line
        FROM placed LEFT JOIN {lemmas} ON word_form = token
        WHERE token NOT IN {DROPPED_WORDS}
        GROUP BY {key}
    )
    SELECT raw.*, if({text} IS NULL, NULL, coalesce(line, '')) AS normalised_text
    FROM raw LEFT JOIN joined USING ({key})
)"""


def word_clouds_sql(texts: str, group: str) -> str:
    """One cloud per group of a relation with ``normalised_text``."""
    return f"""
WITH counted AS (
    SELECT {group}, word, count(*) AS n
    FROM (
        SELECT {group}, unnest(regexp_extract_all(normalised_text, '[a-z0-9]+')) AS word
        FROM {texts}
    )
    WHERE NOT regexp_full_match(word, '[0-9]+') AND word NOT IN (FROM stop_words)
    GROUP BY ALL
),
merged AS (
    SELECT form.{group}, coalesce(singular.word, form.word) AS word, sum(form.n)::bigint AS n
    FROM counted AS form
    LEFT JOIN (FROM counted WHERE word NOT LIKE '%s') AS singular
        ON singular.{group} = form.{group} AND singular.word || 's' = form.word
    GROUP BY 1, 2
)
SELECT *,
    (row_number() OVER (PARTITION BY {group} ORDER BY n DESC, word))::int AS word_rank,
    n / max(n) OVER (PARTITION BY {group}) AS weight
FROM merged
QUALIFY word_rank <= 200
"""


def monthly_percentages_sql(points: str, group: str) -> str:
    """The monthly percentages per group of a relation with ``published_ts`` and ``sentiment``."""
    return f"""
SELECT {group}, month_end, strftime(month_end, '%Y-%m') AS month_label, count(*) AS total,
    100 * count(*) FILTER (sentiment = -1) / count(*) AS negative_pct,
    100 * count(*) FILTER (sentiment = 0) / count(*) AS neutral_pct,
    100 * count(*) FILTER (sentiment = 1) / count(*) AS positive_pct
FROM (SELECT *, last_day({utc_date_sql("published_ts")}) AS month_end FROM {points})
WHERE month_end IS NOT NULL AND sentiment IS NOT NULL
GROUP BY {group}, month_end
"""


IS_USABLE = f"""category IN (-1, 0, 1) AND clean_comment NOT IN {NULL_TOKENS}
    AND NOT regexp_full_match(clean_comment, '[{WHITE_SPACE}]*')"""

CLEAN_ROWS = f"""(
    SELECT min(row_id) AS row_id, clean_comment, category,
        if(md5(clean_comment)[:4] < '3333', 'test', 'train') AS split
    FROM labelled_comments
    WHERE {IS_USABLE}
    GROUP BY clean_comment, category
)"""

CORPUS_TEXTS = normalise_sql(CLEAN_ROWS, "row_id", "clean_comment")

COMMENTS = f"""(
    SELECT DISTINCT ON (comment_id)
        * REPLACE (coalesce(nullif(author_id, ''), 'Unknown') AS author_id),
        {parse_timestamp_sql("published_at")} AS published_ts,
        len(regexp_extract_all(coalesce(comment_text, ''), '[^{VIEWER_WHITE_SPACE}]+')) AS length
    FROM video_comments
)"""

COMMENT_TEXTS = normalise_sql(COMMENTS, "comment_id", "comment_text")

SENTIMENT_POINTS = f"""(
    SELECT DISTINCT ON (point_id) *, {parse_timestamp_sql("published_at")} AS published_ts
    FROM sentiment_points
)"""

VISITS = r"""(
    SELECT *, nullif(
        regexp_extract(tab_url, '^https://(www\.)?tube\.example/watch\?v=([A-Za-z0-9_-]{11})', 2),
        ''
    ) AS video_id
    FROM tab_visits
)"""
