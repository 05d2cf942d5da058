"""DuckDB reference queries for the sentiment point jobs."""

from threadmood.plans.inputs_sql import (
    CLASSES,
    SENTIMENT_POINTS,
    class_counts_sql,
    monthly_percentages_sql,
    rounded_ratio_sql,
    utc_date_sql,
)

_LABELLED_POINTS = f"(FROM {SENTIMENT_POINTS} WHERE sentiment IN (-1, 0, 1))"
_DATED_POINTS = f"(SELECT *, {utc_date_sql('published_ts')} AS day FROM {_LABELLED_POINTS} WHERE day IS NOT NULL)"

VALIDATE_SENTIMENT_POINTS = f"""
SELECT point_id, video_id, published_ts, label,
    CASE
        WHEN published_ts IS NULL THEN 'bad_time'
        WHEN sentiment IS NULL THEN 'no_sentiment'
        WHEN label IS NULL THEN 'stray_sentiment'
        ELSE 'ok'
    END AS verdict
FROM {SENTIMENT_POINTS} LEFT JOIN {CLASSES} ON class = sentiment
"""

VIDEO_SENTIMENT_DISTRIBUTION = f"""
SELECT video_id, class AS sentiment, label, n, {rounded_ratio_sql("100 * n", "total", 1)} AS pct
FROM (
    SELECT video_id, total, unnest([-1, 0, 1]) AS class,
        unnest([n_negative, n_neutral, n_positive]) AS n
    FROM (SELECT video_id, count(*) AS total, {class_counts_sql("sentiment")} FROM {_LABELLED_POINTS} GROUP BY 1)
)
JOIN {CLASSES} USING (class)
"""

VIDEO_SENTIMENT_SCORE = f"""
SELECT *, 5 * (avg_sentiment + 1) AS score,
    rank() OVER (ORDER BY avg_sentiment DESC, n_points DESC) AS score_rank
FROM (
    SELECT video_id, count(*) AS n_points,
        {rounded_ratio_sql("sum(sentiment)", "count(*)", 2)} AS avg_sentiment
    FROM {_LABELLED_POINTS}
    GROUP BY video_id
)
"""

VIDEO_MONTHLY_TREND = monthly_percentages_sql(SENTIMENT_POINTS, "video_id")

DAILY_SENTIMENT_TREND = f"""
SELECT *,
    sum(n_positive - n_negative) OVER week
        / nullif(sum(n_negative + n_neutral + n_positive) OVER week, 0) AS avg_sentiment_7d
FROM (
    SELECT day AS published_day, {class_counts_sql("sentiment")}
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day
        FROM {_DATED_POINTS}
    )
    LEFT JOIN {_DATED_POINTS} USING (day)
    GROUP BY day
)
WINDOW week AS (ORDER BY published_day ROWS 6 PRECEDING)
"""

_CUMULATIVE_MEAN = rounded_ratio_sql(
    "sum(balance) OVER history", "sum(n_points) OVER history", 2
)

VIDEO_SCORE_HISTORY = f"""
SELECT video_id, month_label, n_points, score, 5 * (1 + {_CUMULATIVE_MEAN}) AS score_to_date,
    lag(month_label) OVER history AS previous_month,
    score - lag(score) OVER history AS score_change
FROM (
    SELECT video_id, strftime(day, '%Y-%m') AS month_label, count(*) AS n_points,
        sum(sentiment) AS balance, 5 * (1 + {rounded_ratio_sql("balance", "n_points", 2)}) AS score
    FROM {_DATED_POINTS}
    GROUP BY video_id, month_label
)
WINDOW history AS (PARTITION BY video_id ORDER BY month_label)
"""

COMMENT_BUDGET_BIAS = f"""
SELECT video_id, count(*) AS n_points, count(*) FILTER (age <= 500) AS n_newest,
    avg(sentiment) AS avg_all, avg(sentiment) FILTER (age <= 500) AS avg_newest,
    avg_newest - avg_all AS bias
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY video_id ORDER BY published_ts DESC, point_id DESC) AS age
    FROM {_DATED_POINTS}
)
GROUP BY video_id
"""
