"""Envelope sources for batch replays and streams."""

from tickroute.sources.envelopes import (
    decode_messages,
    distinct_records,
    first_offsets_at_or_after,
    kafka_offsets_json,
    kafka_stream,
    replay_stream,
    require_timestamps,
    select_topics,
    start_from_offsets,
)

__all__ = [
    "decode_messages",
    "distinct_records",
    "first_offsets_at_or_after",
    "kafka_offsets_json",
    "kafka_stream",
    "replay_stream",
    "require_timestamps",
    "select_topics",
    "start_from_offsets",
]
