"""Column expressions for video and author ids."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

VIDEO_HOST = "tube.example"
UNKNOWN_AUTHOR = "Unknown"


def extract_video_id(url: Column, host: str = VIDEO_HOST) -> Column:
    """Extract the 11-character video id from a watch URL on ``host``; null for any other URL."""
    watch_url_pattern = rf"\Ahttps://(?:www\.)?{re.escape(host)}/watch\?v=([\w-]{{11}})"
    return nullif(regexp_extract(url, watch_url_pattern, 1), lit(""))


def author_or_unknown(author: Column) -> Column:
    """Return the author id, or ``UNKNOWN_AUTHOR`` if it is null or empty."""
    return when(author != "", author).otherwise(UNKNOWN_AUTHOR)
