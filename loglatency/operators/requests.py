"""Request-timing records: validation and typed timings.

A record is one JSON object with ``request-uri`` (an absolute URL, as a JSON
string) and ``timer-elapsed`` (milliseconds, as a JSON *string* holding an
integer).  The whole text must be the object; nothing is stripped in front.
Checks run in order and the first that applies decides:

=========================  =======  =============
check                      outcome  reason
=========================  =======  =============
payload is NULL            skip     null_payload
not exactly one object     skip     not_object
a key is missing           skip     missing_key
request-uri not a string   error    uri_type
timer-elapsed not string   error    elapsed_type
not a 64-bit integer text  error    elapsed_value
not an accepted URL        error    url
otherwise                  keep     NULL
=========================  =======  =============
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglatency.functions.fields import elapsed_from_text, json_string_field, url_host
from loglatency.functions.json import json_field_kind, json_object
from loglatency.operators.errors import ERROR, SKIP, keep_rows, with_outcome
from loglatency.operators.records import has_fields

URI_KEY = "request-uri"
ELAPSED_KEY = "timer-elapsed"
RECORD_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def parse_request_text(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``obj``: the record's JSON object as VARIANT, NULL when it is not one.

    Computed once by a generator, so later filters never repeat the parse.
    """
    return records.select("*", F.explode(F.array(json_object(F.col(text_col)))).alias("obj"))


def validate_requests(parsed: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``outcome``, ``reason``, ``host`` and ``elapsed`` to
    :func:`parse_request_text` output; the last two are meaningful for kept
    records only.  A NULL text is a null payload.

    The field kinds, the URL host and the elapsed value are computed once,
    by a generator, and the checks then only read them.
    """
    obj = F.col("obj")
    fields = F.struct(
        json_field_kind(obj, URI_KEY).alias("_uri_kind"),
        json_field_kind(obj, ELAPSED_KEY).alias("_elapsed_kind"),
        url_host(json_string_field(obj, URI_KEY)).alias("host"),
        elapsed_from_text(json_string_field(obj, ELAPSED_KEY)).alias("elapsed"),
    )
    typed = parsed.select("*", F.inline(F.array(fields)))
    decided = with_outcome(typed, [
        (F.col(text_col).isNull(), SKIP, "null_payload"),
        (obj.isNull(), SKIP, "not_object"),
        (~has_fields(obj, (URI_KEY, ELAPSED_KEY)), SKIP, "missing_key"),
        (F.col("_uri_kind") != "STRING", ERROR, "uri_type"),
        (F.col("_elapsed_kind") != "STRING", ERROR, "elapsed_type"),
        (F.col("elapsed").isNull(), ERROR, "elapsed_value"),
        (F.col("host").isNull(), ERROR, "url"),
    ])
    return decided.select(*parsed.columns, "outcome", "reason", "host", "elapsed").drop("obj")


def record_time(obj: Column) -> Column:
    """The record's own ``@timestamp``, a UTC time in milliseconds; NULL when missing or malformed."""
    text = json_string_field(obj, "@timestamp")
    return F.when(text.rlike(RECORD_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))


def request_timings(records: DataFrame, on_error: str = "drop", text_col: str = "text") -> DataFrame:
    """Kept records with ``host`` and ``elapsed`` added; error records are
    dropped or stop the job (``on_error``); skipped ones are always dropped."""
    validated = validate_requests(parse_request_text(records, text_col), text_col)
    return keep_rows(validated, on_error, describe=F.col(text_col)).drop("outcome", "reason")
