"""Report lines as the batch job prints them and the stream job writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(value: Column) -> Column:
    """A 32-bit float as the shortest decimal that reads back as the same float,
    with at least one digit after the point, and E notation below 0.001 or from
    10^7 up (``0.33333334``, ``1.0``, ``9.765625E-4``)."""
    return value.cast("float").cast("string")


def slow_call_line(application: Column, api_name: Column, slow_ratio: Column, n_calls: Column) -> Column:
    """``((application,api_name),(ratio,n_calls))`` with nothing quoted or escaped."""
    return F.concat(
        F.lit("(("), application, F.lit(","), api_name, F.lit("),("),
        float_text(slow_ratio), F.lit(","), n_calls.cast("string"), F.lit("))"),
    )


def host_latency_line(host: Column, n_requests: Column, avg_elapsed: Column) -> Column:
    """``host: n_requests, avg_elapsed`` in plain decimal."""
    return F.concat(host, F.lit(": "), n_requests.cast("string"), F.lit(", "), avg_elapsed.cast("string"))
