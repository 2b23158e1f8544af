"""Structured Streaming jobs: continuous parsing, normalising, running counts and last purchases."""

from cinelake.streaming.jobs import (
    stream_block_ratings,
    stream_daily_counts,
    stream_normalize_reviews,
    stream_product_review_counts,
    stream_title_counts,
)
from cinelake.streaming.purchases import stream_last_purchases

__all__ = [
    "stream_block_ratings",
    "stream_daily_counts",
    "stream_last_purchases",
    "stream_normalize_reviews",
    "stream_product_review_counts",
    "stream_title_counts",
]
