"""Structured Streaming jobs that incrementally update tables and files as input arrives."""

from moundwork.streaming.corrections import stream_corrected_summary
from moundwork.streaming.monitoring import stream_feed_health, stream_rolling_fresh_mix
from moundwork.streaming.pitches import (
    stream_first_pitch_detail,
    stream_first_pitch_summary,
    stream_pitch_ingest,
)
from moundwork.streaming.responses import stream_refresh_outputs

__all__ = [
    "stream_corrected_summary",
    "stream_feed_health",
    "stream_first_pitch_detail",
    "stream_first_pitch_summary",
    "stream_pitch_ingest",
    "stream_refresh_outputs",
    "stream_rolling_fresh_mix",
]
