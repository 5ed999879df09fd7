"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what has landed, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
