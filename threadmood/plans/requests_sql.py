"""DuckDB reference queries for the request jobs that do not require a model."""

from threadmood.plans.inputs_sql import (
    CLASSES,
    parse_timestamp_sql,
    monthly_percentages_sql,
    normalise_sql,
    rounded_ratio_sql,
    word_clouds_sql,
)


def _parse_integer_sql(json_expr: str, pattern: str) -> str:
    return f"""CASE
        WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({json_expr} ->> '$', '{pattern}')
        THEN trunc(({json_expr} ->> '$')::double)
    END"""


_PAYLOADS = """(
    SELECT *,
        if(json_valid(body), body, 'null')::json AS document,
        CASE
            WHEN route IN ('/predict', '/predict_with_timestamps', '/generate_wordcloud')
                THEN 'comments'
            WHEN route = '/generate_chart' THEN 'sentiment_counts'
            WHEN route = '/generate_trend_graph' THEN 'sentiment_data'
        END AS member,
        document -> ('$.' || member) AS payload
    FROM api_requests
)"""

_ELEMENTS = f"""(
    SELECT *,
        {parse_timestamp_sql("(element ->> '$.timestamp')")} AS published_ts,
        {_parse_integer_sql("(element -> '$.sentiment')", "-?[0-9]+")} AS sentiment
    FROM (
        SELECT request_id, route, unnest(found) AS element, generate_subscripts(found, 1) AS pos
        FROM (SELECT *, payload -> '$[*]' AS found FROM {_PAYLOADS})
    )
)"""

_COUNTS = f"""(
    SELECT request_id, class, if(written IS NULL, 0, {_parse_integer_sql("written", "[0-9]+")})::bigint AS n
    FROM (
        SELECT request_id, unnest([-1, 0, 1]) AS class,
            unnest(json_extract(payload, ['$."-1"', '$."0"', '$."1"'])) AS written
        FROM {_PAYLOADS}
        WHERE route = '/generate_chart' AND json_type(payload) = 'OBJECT'
    )
)"""

_ACCEPTED_REQUESTS = f"""(
    SELECT request_id, count(*) AS n_comments
    FROM {_ELEMENTS}
    GROUP BY request_id
    HAVING count(*) = count(*) FILTER (CASE
        WHEN route IN ('/predict', '/generate_wordcloud') THEN json_type(element) = 'VARCHAR'
        WHEN route = '/predict_with_timestamps'
            THEN json_type(element, '$.text') = 'VARCHAR' AND json_exists(element, '$.timestamp')
        WHEN route = '/generate_trend_graph' THEN published_ts IS NOT NULL AND sentiment IS NOT NULL
    END)
    UNION ALL
    SELECT request_id, sum(n)::bigint
    FROM {_COUNTS}
    GROUP BY request_id
    HAVING count(*) FILTER (n >= 0) = 3 AND sum(n) > 0
)"""

VALIDATE_REQUESTS = f"""
SELECT request_id,
    CASE
        WHEN member IS NULL THEN 'unknown_route'
        WHEN json_type(document) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(payload::varchar, 'null') IN ('null', '[]', '{{}}') THEN 'empty'
        WHEN n_comments IS NULL THEN 'bad_content'
        ELSE 'ok'
    END AS verdict,
    n_comments
FROM {_PAYLOADS} LEFT JOIN {_ACCEPTED_REQUESTS} USING (request_id)
"""

CHART_REQUESTS = f"""
SELECT request_id, class AS sentiment, label, n, {rounded_ratio_sql("100 * n", "n_comments", 1)} AS pct
FROM {_COUNTS} JOIN {_ACCEPTED_REQUESTS} USING (request_id) JOIN {CLASSES} USING (class)
"""

_CLOUD_COMMENTS = f"""(
    SELECT request_id, request_id || ':' || pos AS element_id, element ->> '$' AS comment_text
    FROM {_ELEMENTS} JOIN {_ACCEPTED_REQUESTS} USING (request_id)
    WHERE route = '/generate_wordcloud'
)"""

WORD_CLOUD_REQUESTS = word_clouds_sql(
    normalise_sql(_CLOUD_COMMENTS, "element_id", "comment_text"), "request_id"
)

TREND_REQUESTS = monthly_percentages_sql(
    f"(FROM {_ELEMENTS} JOIN {_ACCEPTED_REQUESTS} USING (request_id) WHERE route = '/generate_trend_graph')",
    "request_id",
)
