"""Exact copies in a growing folder of documents, found by a stateful stream.

The stream keeps one entry for every text it has ever seen, in a state store on disk (the
RocksDB provider) that nothing expires from: the text's digest, how often it occurred, and the
row that stays, with its id and where its text lies (file and row).  A later run with the same
``state_dir`` reads only the files that are new, and a newcomer may take over as the row that stays.

Equal digests are a hit, not yet a copy: the whole texts of all hits are then compared with
the text that the entry points to.  Rows that differ in spite of equal digests are grouped by
their text itself, so the result is exact whatever the digest.

Of equal texts the row with the largest ``doc_id`` stays; among repeated ids the one that lies
last, so exactly one row stays.  Null ids come before all others.  A null text is an empty one.
Other columns are ignored.  An empty folder gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.tables import stored
from adpulse.operators.lookup import lookup_side
from adpulse.storage import output_dir
from adpulse.streaming.common import change_log_writer, latest, run_until_caught_up

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
_PLACE = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("file", T.StringType()),
                       T.StructField("row", T.LongType())])
STATE = T.StructType([T.StructField("digest", T.StringType()), T.StructField("n", T.LongType()),
                      T.StructField("keeper", _PLACE)])
BATCH_BYTES = 1 << 40
SNAPSHOT_EVERY = 50
_STORE = "spark.sql.streaming.stateStore"
# State on disk; files take the room that they need, so many small partitions stay small.
_STATE_CONF = {f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               f"{_STORE}.rocksdb.allowFAllocate": "false"}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(digest(text).alias("digest"), text.alias("text"), place.alias("place"))


def update_state(spark: SparkSession, folder: str, state_dir: str, digest: Callable[[Column], Column] = sha256,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in the files of ``folder`` that ``state_dir`` does not know yet; return its entries."""
    arriving = spark.readStream.schema(SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(folder)
    entries = _texts(arriving, digest).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("place").alias("keeper"))
    log = f"{state_dir}/entries"
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        run_until_caught_up(entries.writeStream.outputMode("update").foreachBatch(
            change_log_writer(log, STATE, ["digest"], SNAPSHOT_EVERY)), f"{state_dir}/progress")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return latest(spark, log, STATE, ["digest"])


def find_copies(spark: SparkSession, folder: str, state_dir: str, digest: Callable[[Column], Column] = sha256,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row for each document in ``folder``: ``doc_id``, ``digest``, the ``keep_id`` of the row that
    stays, ``group_size`` and ``kept``."""
    entries = update_state(spark, folder, state_dir, digest, batch_bytes)
    docs = _texts(spark.read.schema(SCHEMA).parquet(folder), digest).join(lookup_side(entries), "digest")
    # Texts travel on only where a digest was met again.
    met = stored(docs.select("digest", "place", "keeper", "n", F.when(F.col("n") > 1, F.col("text")).alias("text")),
                 "dedup_hits")
    hits = met.where("n > 1 and place != keeper")
    kept_texts = met.where("n > 1 and place = keeper").select("digest", F.col("text").alias("kept_text"))
    differing = stored(hits.join(lookup_side(kept_texts), "digest").where("text != kept_text").select(
        "digest", "place", "text"), "dedup_differing")
    groups = differing.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("own_n"), F.max("place").alias("own_keeper"))
    own = differing.join(groups, ["digest", "text"]).select("digest", "place", "own_n", "own_keeper")
    fewer = differing.groupBy("digest").agg(F.count(F.lit(1)).alias("fewer"))
    rows = met.drop("text").join(own, ["digest", "place"], "left").join(fewer, "digest", "left")
    keeper = F.coalesce("own_keeper", "keeper")
    return rows.select(
        F.col("place.doc_id").alias("doc_id"), "digest", keeper["doc_id"].alias("keep_id"),
        F.coalesce("own_n", F.col("n") - F.coalesce("fewer", F.lit(0))).alias("group_size"),
        (F.col("place") == keeper).alias("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, by a first run over the whole folder."""
    # A stream reads a single file only through a pattern; this one matches the table's name alone.
    found = find_copies(spark, f"{data_dir}/document[s].parquet", output_dir(spark, "exact_copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
