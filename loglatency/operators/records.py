"""Small record operators the pipelines are built from.

* :func:`drop_empty_lines`     - zero-length lines out; blank lines stay
* :func:`has_fields`           - all named top-level keys present (a JSON null counts)
* :func:`require_fields`       - rows whose object has all the keys
* :func:`project_message_value`- a topic message reduced to its payload text and time
* :func:`project_api_calls`    - an object reduced to application, API name, duration
* :func:`project_request_timings` - an object reduced to host and elapsed time
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglatency.functions.fields import (
    decode_utf8,
    elapsed_from_text,
    json_float_field,
    json_string_field,
    url_host,
)
from loglatency.functions.json import json_field


def drop_empty_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines of non-zero length; whitespace-only lines are kept."""
    return lines.where(F.length(F.col(value_col)) > 0)


def has_fields(obj: Column, keys: list[str] | tuple[str, ...]) -> Column:
    """True when the object has every key (case-sensitive; a null value counts)."""
    return reduce(lambda a, b: a & b, [json_field(obj, k).isNotNull() for k in keys])


def require_fields(records: DataFrame, keys: list[str] | tuple[str, ...], obj_col: str = "obj") -> DataFrame:
    """Rows whose object in ``obj_col`` has all of ``keys``."""
    return records.where(has_fields(F.col(obj_col), keys))


def project_message_value(messages: DataFrame) -> DataFrame:
    """A topic message without its key: ``text`` (payload decoded as UTF-8
    with replacement) and ``ts`` (the message timestamp)."""
    return messages.select(decode_utf8(F.col("value")).alias("text"), F.col("timestamp").alias("ts"))


def project_api_calls(records: DataFrame, obj_col: str = "obj", text: Column | None = None) -> DataFrame:
    """``application, api_name, duration`` of each object (types not checked
    here); ``text`` is the object's text, for exact rounding."""
    obj = F.col(obj_col)
    return records.select(
        json_string_field(obj, "application").alias("application"),
        json_string_field(obj, "api_name").alias("api_name"),
        json_float_field(obj, "duration", text).alias("duration"),
    )


def project_request_timings(records: DataFrame, obj_col: str = "obj") -> DataFrame:
    """``host, elapsed`` of each object: the URL host and the integer elapsed time."""
    obj = F.col(obj_col)
    return records.select(
        url_host(json_string_field(obj, "request-uri")).alias("host"),
        elapsed_from_text(json_string_field(obj, "timer-elapsed")).alias("elapsed"),
    )
