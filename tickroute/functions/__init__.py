"""Column-level building blocks: decoding, number rules, time buckets, rendering."""

from tickroute.functions.payload import (
    bar_json,
    bar_struct,
    endpoint_url,
    json_array,
    quoted_bar_json,
    utf8_length,
)
from tickroute.functions.text import (
    decode_utf8,
    int32_or_null,
    is_java_double,
    is_wellformed_utf8,
    java_double_or_null,
    split_tokens,
)
from tickroute.functions.timebucket import batch_id, epoch_ms, floor_div, truncate_ms

__all__ = [
    "bar_json",
    "bar_struct",
    "batch_id",
    "decode_utf8",
    "endpoint_url",
    "epoch_ms",
    "floor_div",
    "int32_or_null",
    "is_java_double",
    "is_wellformed_utf8",
    "java_double_or_null",
    "json_array",
    "quoted_bar_json",
    "split_tokens",
    "truncate_ms",
    "utf8_length",
]
