"""Running streaming queries and writing their micro-batches.

Every job writes each micro-batch to ``<output>/batch_id=<N>`` with overwrite,
so a batch replayed after a failure replaces its own folder instead of adding
to it.  Progress (source offsets or files seen, and aggregation state) lives in
the checkpoint location, so a restart carries on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglatency.sources.versions import VersionedTables

AVAILABLE_NOW = "available_now"


def batch_folder_sink(output: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch N to ``<output>/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{output}/batch_id={batch_id}")

    return write


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    trigger: str = AVAILABLE_NOW,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts ``stream`` with a ``foreachBatch`` sink.

    ``trigger`` is ``"available_now"`` (read what is there, then stop; the
    call waits for it and re-raises a failure) or a processing-time interval
    such as ``"1 second"`` (runs until stopped; the running query is returned).

    A new stateful query fixes its number of state partitions when it first
    starts: ``state_partitions``, by default the session's
    ``spark.sql.shuffle.partitions``.  A restart keeps the number stored in its
    checkpoint.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or previous))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, previous)
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def prepare_output(spark: SparkSession, output: str, schema: StructType, fmt: str = "parquet") -> None:
    """Writes an empty ``batch_id=-1`` folder with the output schema on the
    first start, so the output can be read back before any batch has data."""
    marker = f"{output}/batch_id=-1"
    if not output_exists(spark, marker):
        spark.createDataFrame([], schema).write.mode("errorifexists").format(fmt).save(marker)


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All batch folders of ``output``, with their ``batch_id``."""
    return spark.read.parquet(output)


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch (update-mode output)."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    # A batch has one row for each key.  One max_by per column needs no sort.
    return batches.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def merge_batches(spark: SparkSession, output: str, merged: str, keys: list[str], time: str) -> bool:
    """Merges the batch folders of ``output`` into the table ``merged``, kept in
    days of the column ``time``; returns whether there were new ones.

    Each merge takes the folders written since the last one, but for the newest,
    which a restart may still rewrite, and touches only the days in them.
    Readers (:func:`read_merged`) see all of a merge or nothing of it.
    """
    update = VersionedTables(spark, merged).update()
    batches = read_batches(spark, output).where(F.col("batch_id") > update.facts.get("merged", -1))
    newest = batches.agg(F.max("batch_id")).first()[0]
    batches = batches.where(F.col("batch_id") < F.lit(newest))
    added, days = update.write(_latest_with_batch(batches, keys).withColumn("day", F.to_date(time)))
    if not days:
        return False
    before = update.read("rows", days)
    rows = added if before is None else before.unionByName(added)
    update.write(_latest_with_batch(rows, keys).withColumn("day", F.to_date(time)), "rows")
    update.publish(merged=newest - 1)
    return True


def read_merged(spark: SparkSession, output: str, merged: str, keys: list[str]) -> DataFrame:
    """The latest row for each key, from the merged table and the batch folders after it."""
    tables = VersionedTables(spark, merged)
    state = tables.state()
    rows = read_batches(spark, output).where(F.col("batch_id") > state["facts"].get("merged", -1))
    table = tables.read("rows", state=state)
    return latest_rows(rows if table is None else rows.unionByName(table), keys)


def _latest_with_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values], F.max("batch_id").cast("long").alias("batch_id"))


def output_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be read as a Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
