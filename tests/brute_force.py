"""Plain-Python versions of the validation rules, used as independent checks.

They follow the rules as written (Python's ``json`` module for the objects,
``re`` for URLs and integers) and share no code with the Spark operators.
"""

from __future__ import annotations

import json
import re

import numpy as np

JSON_WS = " \t\n\r"


def _no_constants(name):
    raise ValueError(name)


def strict_object(text):
    """The dict when ``text`` is exactly one JSON object (JSON white space
    around it allowed), else None.  Repeated keys: the last wins."""
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _is_number(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def api_line_outcome(value):
    if len(value) == 0:
        return "skip", "empty"
    pos = value.find("{")
    if pos < 0:
        return "error", "no_brace"
    obj = strict_object(value[pos:])
    if obj is None:
        return "error", "bad_json"
    if not all(k in obj for k in ("application", "api_name", "duration")):
        return "skip", "missing_key"
    if not isinstance(obj["application"], str):
        return "error", "application_type"
    if not isinstance(obj["api_name"], str):
        return "error", "api_name_type"
    if not _is_number(obj["duration"]):
        return "error", "duration_type"
    return "keep", None


def api_call(value):
    obj = strict_object(value[value.find("{"):])
    d = obj["duration"]
    return obj["application"], obj["api_name"], (None if d is None else float(np.float32(d)))


URL_RE = re.compile(
    r"(?:[hH][tT][tT][pP][sS]?|[fF][tT][pP]|[fF][iI][lL][eE])://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]*)(?::[0-9]*)?(?:[/?#]|\Z)"
)


def uri_host(uri):
    """(valid, host) for a request URL, trimming characters up to U+0020."""
    start, end = 0, len(uri)
    while end > start and uri[end - 1] <= " ":
        end -= 1
    while start < end and uri[start] <= " ":
        start += 1
    m = URL_RE.match(uri[start:end])
    return (True, m.group(1)) if m else (False, None)


def request_outcome(text):
    """(outcome, reason, host, elapsed) of a decoded request record."""
    if text is None:
        return "skip", "null_payload", None, None
    obj = strict_object(text)
    if obj is None:
        return "skip", "not_object", None, None
    if "request-uri" not in obj or "timer-elapsed" not in obj:
        return "skip", "missing_key", None, None
    uri, el = obj["request-uri"], obj["timer-elapsed"]
    if not isinstance(uri, str):
        return "error", "uri_type", None, None
    if not isinstance(el, str):
        return "error", "elapsed_type", None, None
    if not re.fullmatch(r"[+-]?[0-9]+", el, flags=re.ASCII) or not (-(2**63) <= int(el) < 2**63):
        return "error", "elapsed_value", None, None
    valid, host = uri_host(uri)
    if not valid:
        return "error", "url", None, None
    return "keep", None, host, int(el)


def decode(payload):
    return None if payload is None else bytes(payload).decode("utf-8", "replace")


def epoch_second(ts):
    """Whole UTC epoch second of a datetime (aware or naive UTC)."""
    import calendar
    import math

    if ts.tzinfo is not None:
        return math.floor(ts.timestamp())
    return calendar.timegm(ts.utctimetuple())


def trunc_div(total, count):
    q = abs(total) // count
    return q if total >= 0 else -q


def windows(records, length=10, slide=1):
    """{(window_start_second, host): (n, avg)} from (second, host, elapsed) records."""
    acc = {}
    for s, host, el in records:
        last = s - (s % slide)
        w = last
        while w + length > s:
            n, t = acc.get((w, host), (0, 0))
            acc[(w, host)] = (n + 1, t + el)
            w -= slide
    return {k: (n, trunc_div(t, n)) for k, (n, t) in acc.items()}


def grouped(records):
    """{key: (n, avg)} from (key, elapsed) records."""
    acc = {}
    for key, el in records:
        n, t = acc.get(key, (0, 0))
        acc[key] = (n + 1, t + el)
    return {k: (n, trunc_div(t, n)) for k, (n, t) in acc.items()}
