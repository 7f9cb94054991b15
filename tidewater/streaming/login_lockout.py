"""Account lockouts detected continuously from streams of sign-in attempts and admin actions.

Each stream has its own watermark: its latest event time minus the allowed
lateness. Events are held until both watermarks have passed them, then applied
in event-time order with the batch replay, starting from the stored per-account
state. So one stream may run far ahead of the other. Events older than the
watermark of their own stream when they arrive go to a side output. Lockouts
found in a micro-batch are appended to a lockout-event table. State is versioned
by batch id, so a repeated micro-batch rewrites its own version only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import accounts as ops
from tidewater.streaming.common import exists, run_to_end, sub

KINDS = ("attempt", "change")
#: How late an event may come within its own stream, in microseconds.
LATENESS = 10 * 60 * 1_000_000
ATTEMPT_DDL = "attempt_id long, attempt_ts timestamp, login string, success boolean"
CHANGE_DDL = "change_id long, changed_at timestamp, admin_id long, target_user_id long, action string, new_role_id long"
STATE_DDL = "id long, login string, statut string, tentatives_echouees int, role_id long, n_lockouts long"


def _version_path(state_dir: str, name: str, batch_id: int) -> str:
    return sub(state_dir, name, f"v={batch_id:012d}")


def _latest(spark: SparkSession, state_dir: str, name: str, before: int):
    """Path of the newest version of ``name`` written by a batch before ``before``."""
    root = sub(state_dir, name)
    if not exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    versions = sorted(
        int(s.getPath().getName()[2:]) for s in p.getFileSystem(conf).listStatus(p) if s.getPath().getName().startswith("v=")
    )
    versions = [v for v in versions if v < before and exists(spark, sub(root, f"v={v:012d}", "_SUCCESS"))]
    return sub(root, f"v={versions[-1]:012d}") if versions else None


def _read_seen(spark: SparkSession, state_dir: str, before: int) -> dict[str, int]:
    """Latest event time of each stream that has started, in microseconds."""
    path = _latest(spark, state_dir, "seen", before)
    return json.loads(spark.read.text(path).first()[0]) if path else {}


def apply_batch(spark: SparkSession, batch: DataFrame, users: DataFrame, roles: DataFrame, state_dir: str, batch_id: int,
                final: bool = False) -> None:
    seen = _read_seen(spark, state_dir, batch_id)
    state_path = _latest(spark, state_dir, "accounts", batch_id)
    state = spark.read.parquet(state_path) if state_path else users.select(
        "id", "login", "statut", F.col("tentatives_echouees").cast("int"), F.col("role_id").cast("long"),
        F.lit(0).cast("long").alias("n_lockouts"),
    )
    pending_path = _latest(spark, state_dir, "pending", batch_id)
    pending = spark.read.parquet(pending_path) if pending_path else None
    incoming = batch.select("kind", "ts", "a", "c")
    time = F.unix_micros("ts")
    if not final:
        late = F.lit(False)
        for kind, latest in seen.items():
            late = late | ((F.col("kind") == kind) & (time < latest - LATENESS))
        incoming.filter(late).write.mode("overwrite").parquet(_version_path(state_dir, "late", batch_id))
        incoming = incoming.filter(~late)
    allp = incoming if pending is None else pending.unionByName(incoming)
    allp = allp.dropDuplicates(["kind", "ts", "a", "c"]).cache()
    due = F.lit(final)
    if not final:
        for kind, latest in allp.groupBy("kind").agg(F.max(time)).collect():
            seen[kind] = max(latest, seen.get(kind, latest))
        if len(seen) == len(KINDS):
            due = time < min(seen.values()) - LATENESS
        allp.filter(~due).write.mode("overwrite").parquet(_version_path(state_dir, "pending", batch_id))
    release = allp.filter(due)
    attempts = release.filter(F.col("kind") == "attempt").select("a.*")
    changes = release.filter(F.col("kind") == "change").select("c.*")
    if attempts.take(1) or changes.take(1):
        folded = ops.replay(attempts, changes, state.drop("n_lockouts"), roles)
        fin = ops.final_states(folded).withColumnRenamed("user_id", "id")
        new_state = state.select("id", "login", F.col("n_lockouts").alias("_prev")).join(fin, "id").select(
            "id", "login", "statut", F.col("tentatives_echouees").cast("int"), F.col("role_id").cast("long"),
            (F.col("_prev") + F.col("n_lockouts")).cast("long").alias("n_lockouts"),
        )
        events = ops.lockout_events(folded).withColumn("batch_id", F.lit(batch_id))
        target = sub(state_dir, "final_lockouts") if final else _version_path(state_dir, "lockouts", batch_id)
        events.write.mode("overwrite").parquet(target)
    else:
        new_state = state
    if final:
        # the end-of-input view is not committed: a restarted stream continues from the last batch
        new_state.write.mode("overwrite").parquet(sub(state_dir, "final"))
        allp.unpersist()
        return
    new_state.write.mode("overwrite").parquet(_version_path(state_dir, "accounts", batch_id))
    times = spark.createDataFrame([(json.dumps(seen),)], "value string")
    times.coalesce(1).write.mode("overwrite").text(_version_path(state_dir, "seen", batch_id))
    allp.unpersist()


def combined_stream(spark: SparkSession, attempts_dir: str, changes_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    a = spark.readStream.schema(ATTEMPT_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(attempts_dir)
    c = spark.readStream.schema(CHANGE_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(changes_dir)
    return a.select(
        F.lit("attempt").alias("kind"), F.col("attempt_ts").alias("ts"), F.struct(*a.columns).alias("a"),
        F.lit(None).cast("struct<change_id:bigint,changed_at:timestamp,admin_id:bigint,target_user_id:bigint,action:string,new_role_id:bigint>").alias("c"),
    ).unionByName(
        c.select(
            F.lit("change").alias("kind"), F.col("changed_at").alias("ts"),
            F.lit(None).cast("struct<attempt_id:bigint,attempt_ts:timestamp,login:string,success:boolean>").alias("a"),
            F.struct(*c.columns).alias("c"),
        )
    )


def run(spark: SparkSession, attempts_dir: str, changes_dir: str, users: DataFrame, roles: DataFrame, state_dir: str,
        max_files_per_trigger: int = 1) -> DataFrame:
    """Consume both streams, then release the events still held; return the final account states."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, users, roles, state_dir, batch_id)

    q = (
        combined_stream(spark, attempts_dir, changes_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", sub(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return flush(spark, users, roles, state_dir)


def flush(spark: SparkSession, users: DataFrame, roles: DataFrame, state_dir: str) -> DataFrame:
    """End of input: one row per user with every held event applied (state itself is left as is)."""
    end_id = 10 ** 11
    empty = spark.createDataFrame([], "kind string, ts timestamp, a struct<attempt_id:bigint,attempt_ts:timestamp,login:string,success:boolean>, "
                                     "c struct<change_id:bigint,changed_at:timestamp,admin_id:bigint,target_user_id:bigint,action:string,new_role_id:bigint>")
    apply_batch(spark, empty, users, roles, state_dir, end_id, final=True)
    state = spark.read.parquet(sub(state_dir, "final"))
    return state.select(F.col("id").alias("user_id"), "statut", "tentatives_echouees", "role_id", "n_lockouts")


def late_events(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(sub(state_dir, "late", "*"))


def lockouts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lockout events of committed micro-batches plus those of the latest end-of-input view."""
    schema = "user_id bigint, locked_at timestamp, batch_id int"
    parts = [p for p in (sub(state_dir, "lockouts"), sub(state_dir, "final_lockouts")) if exists(spark, p)]
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(spark.read.schema(schema).parquet(p if p.endswith("final_lockouts") else sub(p, "*")))
    return out
