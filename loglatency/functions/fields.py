"""Typed scalar fields read from log lines and request records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglatency.functions.json import is_json_number_or_null, json_field, json_field_kind, json_string_value, number_text

# An absolute URL as the latency job accepts it, applied to the URL with
# characters up to U+0020 trimmed from both ends: scheme http, https, ftp or
# file in any case; "//"; optional user info ending in "@"; the host, either a
# bracketed literal or text free of / ? # : @; an optional ":" with digits;
# then /, ?, # or the end.  Group 1 is the host exactly as written.
_URL_UP_TO_PORT = r"^(?i:https?|ftp|file)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]*)(?::[0-9]*)?"
URL_PATTERN = _URL_UP_TO_PORT + r"(?:[/?#]|\z)"

# The elapsed time is a JSON string holding an optional sign and ASCII digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

_URL_PADDING = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_log_prefix(line: Column) -> Column:
    """The line from its first ``{``; NULL when it has none."""
    pos = F.instr(line, "{")
    return F.when(pos > 0, F.substr(line, pos))


def decode_utf8(payload: Column) -> Column:
    """Bytes decoded as UTF-8, each maximal ill-formed subpart becoming U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def json_string_field(obj: Column, key: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(json_field_kind(obj, key) == "STRING", json_string_value(obj, key))


def json_float_field(obj: Column, key: str, text: Column | None = None) -> Column:
    """A JSON number rounded to the nearest 32-bit float; NULL for anything else.

    Numbers in exponent form are held as doubles, so rounding those again could
    go the wrong way where the double lies exactly between two floats.  Only
    then is the number read once more from ``text``, the object's own text.
    """
    found = F.try_variant_get(json_field(obj, key), "$", "float")
    if text is not None:
        wide = F.try_variant_get(json_field(obj, key), "$", "double")
        beyond = 2 * wide - found  # as far from the double as the float is, on its other side
        between = (wide != found) & (beyond.cast("float") == beyond)
        is_double = json_field_kind(obj, key) == "DOUBLE"
        found = F.when(is_double & between, number_text(text, key).cast("float")).otherwise(found)
    return F.when(is_json_number_or_null(json_field_kind(obj, key)), found)


def is_integer_text(text: Column) -> Column:
    """True for an optional sign followed by ASCII digits only."""
    return text.rlike(INTEGER_TEXT_PATTERN)


def elapsed_from_text(text: Column) -> Column:
    """The 64-bit integer written in ``text``; NULL when malformed or out of range."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def _trim_url(uri: Column) -> Column:
    return F.regexp_replace(uri, _URL_PADDING, "")


def url_is_valid(uri: Column) -> Column:
    """True when ``uri`` is an absolute URL the latency job accepts."""
    return _trim_url(uri).rlike(URL_PATTERN)


def url_path(uri: Column) -> Column:
    """What follows the host and port of an accepted URL up to ``?``, ``#`` or the end, exactly as written."""
    return F.regexp_extract(_trim_url(uri), _URL_UP_TO_PORT + r"(?=[/?#]|\z)([^?#]*)", 2)


def url_host(uri: Column) -> Column:
    """Host of an accepted URL, keeping case, brackets and any characters; NULL if invalid."""
    trimmed = _trim_url(uri)
    return F.when(trimmed.rlike(URL_PATTERN), F.regexp_extract(trimmed, URL_PATTERN, 1))
