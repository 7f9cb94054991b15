"""Unread-message badges kept current from a stream of messages and a stream of read/delete events.

Both streams are merged into one (a ``kind`` column tells them apart) so an
event may arrive before its message. Per micro-batch, new messages and new
events (deduplicated by id) are appended to their logs, and the badges of the
users the batch can affect — recipients of new messages, readers, and
recipients of messages named by new deletes — are recomputed from the logs
with the batch rules and overwritten by user bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import messages as ops
from tidewater.session import checkpoint_root
from tidewater.streaming.common import N_BUCKETS, bucket_of, exists, run_to_end, sub

MESSAGE_COLS = ("id", "contenu", "date_envoi", "lu", "expediteur_id", "destinataire_id", "shipment_id")
EVENT_COLS = ("event_id", "event_ts", "event_type", "message_id", "user_id", "other_user_id")


def _append_new(spark: SparkSession, rows: DataFrame, key: str, path: str, n_buckets: int, bucket_col: str) -> None:
    rows = rows.dropDuplicates([key])
    if exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    # materialise before appending: the anti-join above reads the log this write extends
    rows = rows.withColumn("bucket", bucket_of(F.col(bucket_col), n_buckets)).checkpoint(eager=True)
    if rows.take(1):
        rows.write.mode("append").partitionBy("bucket").parquet(path)


def apply_batch(spark: SparkSession, batch: DataFrame, users: DataFrame, state_dir: str, n_buckets: int = N_BUCKETS) -> None:
    checkpoint_root(spark)
    msgs = batch.filter(F.col("kind") == "message").select("m.*")
    evs = batch.filter(F.col("kind") == "event").select("e.*")
    _append_new(spark, msgs, "id", sub(state_dir, "messages"), n_buckets, "destinataire_id")
    _append_new(spark, evs, "event_id", sub(state_dir, "events"), n_buckets, "user_id")
    all_m = spark.read.parquet(sub(state_dir, "messages")) if exists(spark, sub(state_dir, "messages")) else None
    if all_m is None:
        return
    # from the whole batch: one that is repeated after a stop may be stored but not counted yet
    del_targets = evs.filter(F.col("event_type") == ops.DELETE).join(
        all_m.select(F.col("id").alias("message_id"), F.col("destinataire_id").alias("user_id_t")), "message_id"
    ).select(F.col("user_id_t").alias("u"))
    affected = (
        msgs.select(F.col("destinataire_id").alias("u"))
        .unionByName(evs.select(F.col("user_id").alias("u")))
        .unionByName(del_targets)
        .distinct()
        .withColumn("bucket", bucket_of(F.col("u"), n_buckets))
    )
    buckets = [r["bucket"] for r in affected.select("bucket").distinct().collect()]
    if not buckets:
        return
    m = all_m.filter(F.col("bucket").isin(buckets)).drop("bucket")
    e = spark.read.parquet(sub(state_dir, "events")).drop("bucket") if exists(spark, sub(state_dir, "events")) else spark.createDataFrame([], evs.schema)
    # events for these recipients: reads come from the recipient, deletes name the message
    e = e.join(m.select(F.col("id").alias("message_id")), "message_id", "left_semi").unionByName(
        e.filter(F.col("event_type") == ops.READ_CONVERSATION)
    )
    after = ops.apply_events(m, e)
    u = users.select(F.col("id").alias("user_id")).withColumn("bucket", bucket_of(F.col("user_id"), n_buckets)).filter(
        F.col("bucket").isin(buckets)
    )
    badges = ops.unread_counts(after, u.drop("bucket").withColumnRenamed("user_id", "id")).withColumn(
        "bucket", bucket_of(F.col("user_id"), n_buckets)
    )
    badges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(sub(state_dir, "badges"))


def combined_stream(spark: SparkSession, messages_dir: str, events_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    m_schema = spark.read.parquet(messages_dir).schema
    e_schema = spark.read.parquet(events_dir).schema
    m = spark.readStream.schema(m_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(messages_dir)
    e = spark.readStream.schema(e_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_dir)
    null_m = F.lit(None).cast(m_schema)
    null_e = F.lit(None).cast(e_schema)
    return m.select(F.lit("message").alias("kind"), F.struct(*m.columns).alias("m"), null_e.alias("e")).unionByName(
        e.select(F.lit("event").alias("kind"), null_m.alias("m"), F.struct(*e.columns).alias("e"))
    )


def run(spark: SparkSession, messages_dir: str, events_dir: str, users: DataFrame, state_dir: str,
        max_files_per_trigger: int = 1, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Consume both streams to the end; return one badge row per user (0 when none)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, users, state_dir, n_buckets)

    q = (
        combined_stream(spark, messages_dir, events_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", sub(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return badges(spark, users, state_dir)


def badges(spark: SparkSession, users: DataFrame, state_dir: str) -> DataFrame:
    ids = users.select(F.col("id").alias("user_id"))
    if not exists(spark, sub(state_dir, "badges")):
        return ids.withColumn("unread", F.lit(0).cast("long"))
    b = spark.read.parquet(sub(state_dir, "badges")).select("user_id", "unread")
    return ids.join(b, "user_id", "left").select("user_id", F.coalesce(F.col("unread"), F.lit(0)).cast("long").alias("unread"))
