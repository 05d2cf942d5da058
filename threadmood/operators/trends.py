"""Aggregations over ``sentiment``: class distributions, scores and trends over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from threadmood.functions.ratios import scaled_ratio
from threadmood.functions.sentiment import (
    CLASSES,
    COUNT_COLUMNS,
    LABELS,
    class_counts,
    class_percentages,
    is_valid_class,
    label,
    mean_in_hundredths,
    score_out_of_ten,
)
from threadmood.functions.times import (
    month_end,
    month_label,
    parse_timestamp,
    to_utc_date,
)
from threadmood.operators.ordering import add_running_totals, top_k_per_group
from threadmood.operators.skew import explode_salts, hash_salt, get_shuffle_partitions
from threadmood.workspace import materialise

SMOOTHING_DAYS = 7


def validate_points(points: DataFrame) -> DataFrame:
    """Add ``published_ts``, ``label`` and a validation ``verdict`` to raw sentiment points.

    ``reason`` is set to the verdict for points that are unusable in any trend. An out-of-range
    sentiment is not rejected, because it still counts towards the monthly total.
    """
    sentiment = col("sentiment")
    reason = when(isnull("published_ts"), "bad_time").when(
        sentiment.isNull(), "no_sentiment"
    )
    verdict = coalesce(
        reason, when(is_valid_class(sentiment), "ok").otherwise("stray_sentiment")
    )
    parsed = points.withColumn("published_ts", parse_timestamp(col("published_at")))
    return parsed.withColumns(
        {"label": label(sentiment), "verdict": verdict, "reason": reason}
    )


def unpivot_class_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the three class counts into one row per class, with a percentage to one decimal."""
    total = sum(col(name) for name in COUNT_COLUMNS.values())
    class_structs = [
        struct(
            lit(sentiment).alias("sentiment"),
            lit(LABELS[sentiment]).alias("label"),
            col(COUNT_COLUMNS[sentiment]).alias("n"),
        )
        for sentiment in reversed(CLASSES)
    ]
    unpivoted = counts.select(
        *group_cols, total.alias("total"), inline(array(*class_structs))
    )
    per_mille = scaled_ratio(col("n"), col("total"), 3)
    return unpivoted.withColumn("pct", per_mille / 10).drop("total")


def sentiment_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and percentages per group. ``sentiment`` must be a valid class."""
    return unpivot_class_counts(
        df.groupBy(*group_cols).agg(*class_counts(col("sentiment"))), group_cols
    )


def monthly_trend(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and percentages per group and UTC month of ``published_ts``.

    Out-of-range sentiments count towards ``total`` only. Months without rows are omitted.
    """
    return (
        df.groupBy(*group_cols, month_end(col("published_ts")).alias("month_end"))
        .agg(count("*").alias("total"), *class_counts(col("sentiment")))
        .select(
            *group_cols,
            "month_end",
            month_label(col("month_end")).alias("month_label"),
            "total",
            *COUNT_COLUMNS.values(),
            *class_percentages(col("total")),
        )
    )


def monthly_percentages(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return monthly totals and percentages for charting, without the class counts."""
    return monthly_trend(df, group_cols).drop(*COUNT_COLUMNS.values())


def daily_trend(points: DataFrame) -> DataFrame:
    """Compute class counts and a seven-day rolling mean for every day in the data's date range."""
    count_cols = list(COUNT_COLUMNS.values())
    by_day = points.groupBy(to_utc_date(col("published_ts")).alias("day"))
    daily_counts = materialise(
        by_day.agg(*class_counts(col("sentiment"))), "daily-counts"
    )
    # Replicate each day's counts into every rolling window that includes that day.
    lag = explode(sequence(lit(0), lit(SMOOTHING_DAYS - 1)))
    net_sentiment = F.sum(col("n_positive") - col("n_negative"))
    rolling_stats = (
        daily_counts.withColumn("lag", lag)
        .groupBy(date_add("day", "lag").alias("published_day"))
        .agg(
            *(
                F.sum(when(col("lag") == 0, col(name))).alias(name)
                for name in count_cols
            ),
            (net_sentiment / F.sum(sum(map(col, count_cols)))).alias(
                "avg_sentiment_7d"
            ),
        )
    )
    date_spine = daily_counts.agg(
        sequence(unix_date(F.min("day")), unix_date(F.max("day"))).alias("n")
    )
    return (
        date_spine.select(explode("n").alias("n"))
        .select(date_from_unix_date("n").alias("published_day"))
        .join(rolling_stats, "published_day", "left")
        .fillna(0, count_cols)
    )


def video_scores(points: DataFrame) -> DataFrame:
    """Compute each video's mean sentiment, score out of ten and global rank.

    Ranks are computed on distinct (score, point count) pairs, which are far fewer than videos.
    With ``n`` points in total, at most ``n / k`` videos have ``k`` points. The rank join salts them
    across ``1 / k`` of the tasks, so no task gets more rows than its even share of the points.
    """
    videos = points.groupBy("video_id").agg(
        count("*").alias("n_points"),
        mean_in_hundredths(F.sum("sentiment"), count("*")).alias("mean"),
    )
    tie_groups = videos.groupBy("mean", "n_points").agg(count("*").alias("n_videos"))
    rank_order = [desc("mean"), desc("n_points")]
    ranked = add_running_totals(
        tie_groups, [], rank_order, {"through": col("n_videos")}, -col("mean")
    )
    n_salts = ceil(get_shuffle_partitions(points) / col("n_points"))
    videos = videos.withColumn("n_salts", n_salts).withColumn(
        "salt", hash_salt("video_id")
    )
    ranked = ranked.withColumn("n_salts", n_salts).withColumn("salt", explode_salts())
    return videos.join(ranked, ["mean", "n_points", "salt"]).select(
        "video_id",
        "n_points",
        (col("mean") / 100).alias("avg_sentiment"),
        score_out_of_ten(col("mean")).alias("score"),
        (col("through") - col("n_videos") + 1).alias("score_rank"),
    )


def score_history(points: DataFrame) -> DataFrame:
    """Compute each video's monthly score, cumulative score and change from its prior active month."""
    monthly_totals = points.groupBy(
        "video_id", month_end(col("published_ts")).alias("month_end")
    ).agg(count("*").alias("n_points"), F.sum("sentiment").alias("balance"))
    window = Window.partitionBy("video_id").orderBy("month_end")
    month = month_label(col("month_end"))
    mean = mean_in_hundredths(col("balance"), col("n_points"))
    cumulative_mean = mean_in_hundredths(
        F.sum("balance").over(window), F.sum("n_points").over(window)
    )
    return monthly_totals.select(
        "video_id",
        month.alias("month_label"),
        "n_points",
        score_out_of_ten(mean).alias("score"),
        score_out_of_ten(cumulative_mean).alias("score_to_date"),
        F.lag(month).over(window).alias("previous_month"),
        ((mean - F.lag(mean).over(window)) / 20).alias("score_change"),
    )


def _video_means(points: DataFrame, count_col: str, mean_col: str) -> DataFrame:
    """Return each video's point count and unrounded mean sentiment under the given column names."""
    return points.groupBy("video_id").agg(
        count("*").alias(count_col), avg("sentiment").alias(mean_col)
    )


def recency_sample_bias(points: DataFrame, sample_size: int) -> DataFrame:
    """Compare the mean of each video's latest ``sample_size`` points with its overall mean."""
    latest_first = [desc("published_ts"), desc("point_id")]
    latest_points = top_k_per_group(
        points, ["video_id"], latest_first, sample_size, "place"
    )
    return (
        _video_means(points, "n_points", "avg_all")
        .join(_video_means(latest_points, "n_newest", "avg_newest"), "video_id")
        .select("video_id", "n_points", "n_newest", "avg_all", "avg_newest")
        .withColumn("bias", col("avg_newest") - col("avg_all"))
    )


def sample_points(points: DataFrame, sample_size: int, seed: int = 42) -> DataFrame:
    """Sample ``sample_size`` points per video without replacement, by lowest seeded hash.

    Each row includes ``n_points``, the video's point count before sampling.
    """
    hashed = points.withColumn("lot", xxhash64(lit(seed), "point_id"))
    sampled = top_k_per_group(
        hashed, ["video_id"], ["lot", "point_id"], sample_size, "draw"
    ).drop("lot")
    return sampled.join(
        points.groupBy("video_id").agg(count("*").alias("n_points")), "video_id"
    )
