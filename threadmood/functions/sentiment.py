"""The three sentiment classes and the metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

from threadmood.functions.ratios import percent, scaled_ratio

# Display name for each class value.
LABELS = {-1: "Negative", 0: "Neutral", 1: "Positive"}
CLASSES = tuple(LABELS)
COUNT_COLUMNS = {value: f"n_{name.lower()}" for value, name in LABELS.items()}
SHARE_COLUMNS = {value: f"{name.lower()}_pct" for value, name in LABELS.items()}


def is_valid_class(sentiment: Column) -> Column:
    """Return whether the value is one of the three sentiment classes."""
    return sentiment.isin(*CLASSES)


def label(sentiment: Column) -> Column:
    """Return the display name of a class, or null for an invalid value."""
    return coalesce(*(when(sentiment == value, name) for value, name in LABELS.items()))


def class_counts(sentiment: Column) -> list[Column]:
    """Return ``n_negative``, ``n_neutral`` and ``n_positive`` aggregates (a zero-filled pivot)."""
    return [
        count_if(sentiment == value).alias(name)
        for value, name in COUNT_COLUMNS.items()
    ]


def class_percentages(total: Column) -> list[Column]:
    """Return the three class count columns as unrounded percentages of ``total``."""
    return [
        percent(col(COUNT_COLUMNS[v]), total).alias(SHARE_COLUMNS[v]) for v in CLASSES
    ]


def mean_in_hundredths(sentiment_sum: Column, n: Column) -> Column:
    """Return the mean sentiment ``sentiment_sum / n`` in integer hundredths, from -100 to 100."""
    return scaled_ratio(sentiment_sum, n, 2)


def score_out_of_ten(mean_hundredths: Column) -> Column:
    """Rescale a rounded mean sentiment from [-100, 100] to [0, 10]."""
    return (mean_hundredths + 100) / 20
