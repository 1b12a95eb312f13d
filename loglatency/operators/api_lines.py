"""API call log lines: validation and typed call records.

A good line is an optional prefix without ``{``, then one JSON object with
string keys ``application`` and ``api_name`` and a number (or null)
``duration``.  Checks run in order and the first that applies decides:

==================  =======  ==================
check               outcome  reason
==================  =======  ==================
zero-length line    skip     empty
no ``{``            error    no_brace
not one object      error    bad_json
a key is missing    skip     missing_key
application type    error    application_type
api_name type       error    api_name_type
duration type       error    duration_type
otherwise           keep     NULL
==================  =======  ==================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglatency.functions.fields import json_float_field, json_string_field, strip_log_prefix
from loglatency.functions.json import is_json_number_or_null, json_field_kind, json_object
from loglatency.operators.errors import ERROR, SKIP, keep_rows, with_outcome
from loglatency.operators.records import has_fields

API_KEYS = ("application", "api_name", "duration")


def path_segment(path: Column, from_end: int) -> Column:
    """The ``from_end``-th last ``/``-separated segment of a path (1 = file name);
    NULL for a shorter path."""
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def log_path_parts(path: Column) -> list[Column]:
    """collector, service and day of ``<root>/<collector>/<service>/<yyyy-MM-dd>/<name>.log``."""
    return [
        path_segment(path, 4).alias("collector"),
        path_segment(path, 3).alias("service"),
        F.try_to_date(path_segment(path, 2), "yyyy-MM-dd").alias("day"),
    ]


def in_service_day(path: Column, service: str, day: str) -> Column:
    """True for a ``.log`` file of ``service`` filed under ``day``.

    The ``contains`` test is pushed to the scan; the segment tests make it exact.
    """
    return (
        path.contains(f"/{service}/{day}/")
        & (path_segment(path, 3) == service)
        & (path_segment(path, 2) == day)
        & path.endswith(".log")
    )


def parse_api_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``obj``: the line's JSON object as VARIANT (NULL when unreadable).

    The object is computed once, by a generator; later filters cannot be
    pushed beneath it, so the parse is never repeated inside them.
    """
    obj = json_object(strip_log_prefix(F.col(value_col)))
    return lines.select("*", F.explode(F.array(obj)).alias("obj"))


def validate_api_lines(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``outcome``, ``reason`` and the typed ``application``, ``api_name``
    and ``duration`` to :func:`parse_api_lines` output.  The typed fields are
    meaningful for kept lines only."""
    value, obj = F.col(value_col), F.col("obj")
    kinds = {k: json_field_kind(obj, k) for k in API_KEYS}
    missing = ~has_fields(obj, API_KEYS)
    decided = with_outcome(parsed, [
        (F.length(value) == 0, SKIP, "empty"),
        (F.instr(value, "{") == 0, ERROR, "no_brace"),
        (obj.isNull(), ERROR, "bad_json"),
        (missing, SKIP, "missing_key"),
        (kinds["application"] != "STRING", ERROR, "application_type"),
        (kinds["api_name"] != "STRING", ERROR, "api_name_type"),
        (~is_json_number_or_null(kinds["duration"]), ERROR, "duration_type"),
    ])
    return decided.select(
        *parsed.columns,
        "outcome",
        "reason",
        json_string_field(obj, "application").alias("application"),
        json_string_field(obj, "api_name").alias("api_name"),
        json_float_field(obj, "duration", strip_log_prefix(value)).alias("duration"),
    ).drop("obj")


def api_calls(lines: DataFrame, on_error: str = "drop", value_col: str = "value") -> DataFrame:
    """Kept lines as typed calls: the input columns plus application, api_name
    and duration.  Error lines are dropped or stop the job (``on_error``)."""
    validated = validate_api_lines(parse_api_lines(lines, value_col), value_col)
    kept = keep_rows(validated, on_error, describe=F.col(value_col))
    return kept.drop("outcome", "reason")
