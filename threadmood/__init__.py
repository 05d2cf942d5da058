"""Spark jobs for sentiment analysis of video comments."""

__version__ = "0.1.0"
