"""Incremental (Structured Streaming) versions of the aggregation jobs."""

from strata.streaming.jobs import (
    parse_xy,
    running_regression,
    stream_comment_mean_score,
    stream_host_traffic,
    stream_word_count,
)
from strata.streaming.updates import latest, run_update_stream, start_update_stream

__all__ = [
    "latest",
    "parse_xy",
    "run_update_stream",
    "running_regression",
    "start_update_stream",
    "stream_comment_mean_score",
    "stream_host_traffic",
    "stream_word_count",
]
