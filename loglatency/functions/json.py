"""Strict reading of JSON objects into Spark's VARIANT type.

``try_parse_json`` stops after the first complete value, so ``{"a":1} x`` and
``{"a":1}}`` parse as ``{"a":1}``.  A log record must be exactly one object
with only JSON white space around it, so :func:`json_object` parses the text
wrapped in an array and, where that is not conclusive, adds a structural
check: with string literals removed, the brackets of the text must close the
first ``{`` at its very last non-blank character.  Everything stays inside
JVM expressions; no Python runs per row.

Repeated keys need ``spark.sql.variant.allowDuplicateKeys=true`` (set by
:func:`loglatency.session.configure_session`); the last value then wins.  Keys
are compared after unescaping and case matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The four white-space characters JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"

# A JSON string literal, or a run of characters that are neither brackets nor
# quotes.  Removing every match leaves only the brackets that structure the
# text (plus the quote of an unterminated string, which is never valid).
_STRUCTURE_NOISE = r'"(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++'

# A number of a JSON text, after whatever precedes it since the last one.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++)*+)(-?[0-9][0-9.eE+\-]*+)'

# A closing brace followed (after JSON white space) by a closing bracket.
_OBJECT_THEN_CLOSE = r"\}[ \t\n\r]*\]"


def _closes_once_at_end(text: Column) -> Column:
    """True when the text's brackets return to depth zero exactly once, at the end."""
    brackets = F.split(F.regexp_replace(text, _STRUCTURE_NOISE, ""), "")

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["depth"] + (
            F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        )
        closed = acc["closed"] + F.when(ch.isin("}", "]") & (depth == 0), 1).otherwise(0)
        return F.struct(depth.alias("depth"), closed.alias("closed"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))
    return F.aggregate(brackets, start, step, lambda acc: (acc["depth"] == 0) & (acc["closed"] == 1))


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    White space (space, tab, line feed, carriage return) may surround the
    object.  Invalid or truncated JSON, arrays, scalars, prefixes and any text
    after the object give NULL.

    The text is parsed once, wrapped as ``[text]``: text after the object then
    breaks the parse or adds a second element, except when it starts with
    ``]`` (the array closes early and the rest is ignored).  Only texts where
    a ``}`` is followed, after white space, by ``]`` need the full bracket
    walk; the others are settled by the wrapped parse alone.
    """
    blank = F.lit(JSON_WHITESPACE)

    # Each intermediate value is bound once through a one-element array and
    # a lambda, so the trimmed text is made once and parsed at most once.
    def from_inner(inner: Column) -> Column:
        braced = inner.startswith("{") & inner.endswith("}")
        wrapped = F.when(braced, F.try_parse_json(F.concat(F.lit("["), inner, F.lit("]"))))

        def from_wrapped(parsed: Column) -> Column:
            single = parsed.isNotNull() & F.variant_get(parsed, "$[1]", "variant").isNull()
            may_close_early = (F.instr(inner, "]") > 0) & inner.rlike(_OBJECT_THEN_CLOSE)
            shaped = single & (~may_close_early | _closes_once_at_end(inner))
            return F.when(shaped, F.variant_get(parsed, "$[0]", "variant"))

        return _bind(wrapped, from_wrapped)

    return _bind(F.rtrim(F.ltrim(text, blank), blank), from_inner)


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def number_text(text: Column, key: str) -> Column:
    """The number of a top-level field exactly as the JSON object ``text`` writes it."""
    field = StructType([StructField(key, StringType())])
    return F.from_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), field)[key]


def parse_json_lenient(text: Column) -> Column:
    """VARIANT of ``text`` when it is one JSON object, else the empty object."""
    return F.coalesce(json_object(text), F.parse_json(F.lit("{}")))


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_field(obj: Column, key: str) -> Column:
    """The top-level field ``key`` as VARIANT.

    SQL NULL when the key is missing; a JSON ``null`` is a present field (a
    variant null), as a log record that carries the key with no value.
    """
    return F.variant_get(obj, _path(key), "variant")


def json_string_value(obj: Column, key: str) -> Column:
    """The field as text, for a field known to be a JSON string."""
    return F.variant_get(json_field(obj, key), "$", "string")


def json_field_kind(obj: Column, key: str) -> Column:
    """Type name of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when missing."""
    return F.schema_of_variant(json_field(obj, key))


def is_json_number_or_null(kind: Column) -> Column:
    """True for the kinds a JSON number (or null) parses to."""
    return kind.isin("BIGINT", "DOUBLE", "VOID") | kind.startswith("DECIMAL(")
