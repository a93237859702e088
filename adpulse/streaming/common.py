"""Stream sources, the per-batch change log and the run loop shared by the jobs.

A change log is a Parquet table partitioned by ``batch_id``.  Each micro-batch
overwrites its own partition, so a batch that is retried after a failure
replaces its earlier attempt instead of adding to it, and the current value
of a key is the row of its highest batch.  Aggregating jobs feed it with the
running totals that Spark's state store emits in ``update`` mode, so the log
holds absolute values and replaying a batch is harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.storage import cut_lineage

BATCH_COL = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest first, optionally a few per batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    Progress is kept in ``checkpoint``; the next call resumes after the last
    committed batch.  Failures are raised.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_stream(writer, checkpoint: str, every: str | None, result: Callable[[], DataFrame]):
    """Catch up and return ``result()``; or, with ``every`` (such as ``"1 minute"``),
    start the query on that processing-time trigger and return the running
    ``StreamingQuery``.  Either way a later run resumes from ``checkpoint``."""
    if every:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    run_until_caught_up(writer, checkpoint)
    return result()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the change-log partition of ``batch_id`` with ``df``."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def snapshot_path(path: str) -> str:
    """Folder of the compacted snapshots that sit beside a change log."""
    return path.rstrip("/") + ".snapshots"


def change_log_writer(path: str, schema: T.StructType | None = None, keys: Sequence[str] = (),
                      compact_every: int = 0,
                      prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to the log.

    With ``compact_every`` (and the rows' ``schema`` and ``keys``), every that
    many batches the current value of every key is also written as a snapshot
    for that batch, so readers start from the newest snapshot and skip older
    log partitions.  A retried batch rewrites the same log partition and
    snapshot, so both stay exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, path, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            current = cut_lineage(latest(spark, path, schema, keys, upto=batch_id))
            write_batch(current, snapshot_path(path), batch_id)
    return write


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A change log with its ``batch_id`` partition column."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path)


def _newest_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                     upto: int | None) -> int | None:
    snaps = snapshot_path(path)
    if not exists(spark, snaps):
        return None
    ids = read_log(spark, snaps, schema)
    if upto is not None:
        ids = ids.where(F.col(BATCH_COL) <= F.lit(upto))
    return ids.agg(F.max(BATCH_COL)).first()[0]


def log_rows(spark: SparkSession, path: str, schema: T.StructType,
             upto: int | None = None) -> DataFrame:
    """The rows that decide current values up to batch ``upto``: the newest snapshot
    and the log partitions after it (older partitions are pruned).  A log that
    was never written reads as empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], T.StructType(
            [*schema.fields, T.StructField(BATCH_COL, T.LongType())]))
    log = read_log(spark, path, schema)
    if upto is not None:
        log = log.where(F.col(BATCH_COL) <= F.lit(upto))
    snap = _newest_snapshot(spark, path, schema, upto)
    if snap is not None:
        log = log.where(F.col(BATCH_COL) > F.lit(snap)).unionByName(
            read_log(spark, snapshot_path(path), schema).where(F.col(BATCH_COL) == F.lit(snap)))
    return log


def newest_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of its row with the highest ``batch_id``."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v"))
    return best.select(*keys, *[F.col("__v")[v].alias(v) for v in values])


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
           upto: int | None = None) -> DataFrame:
    """Current value of every key: its row from the highest batch (up to ``upto``).

    Reading starts from the newest snapshot; older log partitions are pruned
    by their ``batch_id``.  Keys are compared NULL-safely, so NULL is an
    ordinary key value.
    """
    return newest_values(log_rows(spark, path, schema, upto), keys)
