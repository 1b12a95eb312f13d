"""Column expressions shared by the batch and streaming jobs."""

from loglatency.functions.fields import (
    decode_utf8,
    elapsed_from_text,
    is_integer_text,
    json_float_field,
    json_string_field,
    strip_log_prefix,
    url_host,
    url_is_valid,
)
from loglatency.functions.json import json_field, json_field_kind, json_object, parse_json_lenient
from loglatency.functions.text import float_text, host_latency_line, slow_call_line

__all__ = [
    "decode_utf8",
    "elapsed_from_text",
    "float_text",
    "host_latency_line",
    "is_integer_text",
    "json_field",
    "json_field_kind",
    "json_float_field",
    "json_object",
    "json_string_field",
    "parse_json_lenient",
    "slow_call_line",
    "strip_log_prefix",
    "url_host",
    "url_is_valid",
]
