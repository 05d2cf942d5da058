"""DuckDB SQL for the final output tables of the streaming jobs that do not require a model."""

from threadmood.plans.comments_sql import VIDEO_COMMENT_SUMMARY
from threadmood.plans.inputs_sql import (
    COMMENT_TEXTS,
    SENTIMENT_POINTS,
    class_counts_sql,
    parse_timestamp_sql,
    utc_date_sql,
    word_clouds_sql,
)
from threadmood.plans.pages_sql import UNNEST_COMMENT_PAGES
from threadmood.plans.requests_sql import VALIDATE_REQUESTS
from threadmood.plans.sentiment_sql import VIDEO_MONTHLY_TREND

STREAM_DAILY_SENTIMENT = f"""
SELECT video_id, {utc_date_sql("published_ts")} AS published_day, {class_counts_sql("sentiment")},
    count(*) AS total
FROM {SENTIMENT_POINTS}
WHERE sentiment IS NOT NULL AND timezone('UTC', received_at) < published_day + INTERVAL 48 HOUR
GROUP BY video_id, published_day
"""

STREAM_MONTHLY_TREND = f"SELECT * EXCLUDE (month_label) FROM ({VIDEO_MONTHLY_TREND})"

STREAM_VIDEO_SUMMARY = VIDEO_COMMENT_SUMMARY

STREAM_WORD_CLOUD = f"""
SELECT * EXCLUDE (cloud)
FROM ({word_clouds_sql(f"(SELECT *, 1 AS cloud FROM {COMMENT_TEXTS})", "cloud")})
"""

STREAM_LAND_PAGES = f"""
SELECT item.* EXCLUDE (published_at), {parse_timestamp_sql("published_at")} AS published_ts,
    {utc_date_sql("fetched_at")} AS fetched_day
FROM ({UNNEST_COMMENT_PAGES}) AS item JOIN comment_pages USING (page_id)
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT {utc_date_sql("received_at")} AS received_day, route, verdict, count(*) AS n_requests,
    coalesce(sum(n_comments), 0)::bigint AS n_comments
FROM ({VALIDATE_REQUESTS}) JOIN api_requests USING (request_id)
GROUP BY ALL
"""
