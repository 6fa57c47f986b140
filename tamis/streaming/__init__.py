"""Structured Streaming jobs that process raw tables incrementally.

Each call processes the files that are new since the last call with the same ``output``, and stops.
"""

from tamis.streaming.sales import stream_daily_takings, stream_quantity_total
from tamis.streaming.scoring import stream_household_scoring

__all__ = [
    "stream_daily_takings",
    "stream_household_scoring",
    "stream_quantity_total",
]
