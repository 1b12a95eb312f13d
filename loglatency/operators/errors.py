"""What to do with a record that cannot be read.

Each validated row carries ``outcome`` ('keep', 'skip' or 'error') and
``reason``.  Skipped rows are always dropped.  Error rows are dropped under
``on_error="drop"``; under ``on_error="fail"`` the first one evaluated stops
the job with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_MODES = ("drop", "fail")

KEEP, SKIP, ERROR = "keep", "skip", "error"


def check_on_error(on_error: str) -> str:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    return on_error


def with_outcome(df: DataFrame, cases: list[tuple[Column, str, str]]) -> DataFrame:
    """Adds ``reason`` and ``outcome`` from ordered ``(condition, outcome,
    reason)`` checks; the first condition that holds decides, and a row no
    check catches is 'keep' with a NULL reason.

    The reason is computed once, by a generator, so a later filter on the
    outcome never repeats the checks; the outcome is a lookup of the reason.
    """
    reason = None
    for cond, _, why in cases:
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    skips = sorted({why for _, out, why in cases if out == SKIP})
    decided = df.select("*", F.explode(F.array(reason)).alias("reason"))
    outcome = (
        F.when(F.col("reason").isNull(), F.lit(KEEP))
        .when(F.col("reason").isin(*skips), F.lit(SKIP))
        .otherwise(F.lit(ERROR))
    )
    return decided.withColumn("outcome", outcome)


def keep_rows(validated: DataFrame, on_error: str, describe: Column | None = None) -> DataFrame:
    """Rows whose outcome is 'keep'.

    Under ``fail`` an error row raises instead; the check sits in the same
    predicate as the keep test, so the optimizer cannot drop or reorder it.
    """
    check_on_error(on_error)
    if on_error == "drop":
        return validated.where(F.col("outcome") == KEEP)
    detail = describe if describe is not None else F.lit("")
    message = F.concat(F.lit("unreadable record ("), F.col("reason"), F.lit("): "), detail)
    checked = F.when(F.col("outcome") == ERROR, F.raise_error(message)).otherwise(F.col("outcome"))
    return validated.where(checked == KEEP)


def error_rows(validated: DataFrame) -> DataFrame:
    """Rows whose outcome is 'error', for a quarantine table."""
    return validated.where(F.col("outcome") == ERROR)
