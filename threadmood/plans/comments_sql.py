"""DuckDB reference queries for the exact (non-approximate) jobs on collected comments."""

from threadmood.plans.inputs_sql import (
    COMMENT_TEXTS,
    COMMENTS,
    VISITS,
    rounded_ratio_sql,
    word_clouds_sql,
)

_AVERAGE_WORDS = rounded_ratio_sql("sum(length)", "count(*)", 2)
_ARRIVAL_NUMBER = (
    "row_number() OVER (PARTITION BY video_id ORDER BY received_at, comment_id)"
)

VIDEO_COMMENT_SUMMARY = f"""
SELECT video_id, count(*) AS total_comments, count(DISTINCT author_id) AS unique_commenters,
    sum(length)::bigint AS total_words, {_AVERAGE_WORDS} AS avg_words
FROM {COMMENTS}
GROUP BY video_id
"""

COMMENTER_ACTIVITY = f"""
SELECT author_id, count(*) AS total_comments, count(DISTINCT video_id) AS n_videos,
    count(DISTINCT comment_text) AS n_texts, {_AVERAGE_WORDS} AS avg_words,
    min(published_ts) AS first_published, max(published_ts) AS last_published
FROM {COMMENTS}
GROUP BY author_id
"""

FIRST_COMMENTS_PER_VIDEO = f"""
SELECT video_id, ({_ARRIVAL_NUMBER})::int AS pos, comment_id, comment_text, author_id
FROM {COMMENTS}
QUALIFY pos <= 25
"""

VIDEO_WORD_CLOUD = word_clouds_sql(COMMENT_TEXTS, "video_id")

VISIT_OUTCOMES = f"""
SELECT visit_id, visit.video_id,
    CASE
        WHEN visit.video_id IS NULL THEN 'invalid_url'
        WHEN count(comment_id) = 0 THEN 'no_comments'
        ELSE 'ok'
    END AS outcome,
    if(visit.video_id IS NULL, NULL, count(comment_id)) AS total_comments,
    if(visit.video_id IS NULL, NULL, count(DISTINCT author_id)) AS unique_commenters
FROM {VISITS} AS visit
LEFT JOIN {COMMENTS} AS seen ON seen.video_id = visit.video_id AND received_at <= opened_at
GROUP BY visit_id, visit.video_id
"""

PACK_SCORING_BATCHES = f"""
SELECT video_id, ((pos + 499) // 500)::int AS batch_no, count(*)::int AS n_comments,
    list({{'text': comment_text, 'timestamp': published_at, 'authorId': author_id}} ORDER BY pos)
        AS comments
FROM (SELECT *, {_ARRIVAL_NUMBER} AS pos FROM {COMMENTS} WHERE comment_text IS NOT NULL)
GROUP BY video_id, batch_no
"""
