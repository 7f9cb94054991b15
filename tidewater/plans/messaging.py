"""Message and user-directory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import messages as ops
from tidewater.sources.tables import read_table


def apply_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.apply_events(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "message_events"))


def ignored_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of read and delete events that changed no message, by cause."""
    return ops.ignored_events(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "message_events"))


def write_message_events(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the updated message table (all stored columns) and return the ignored-event report."""
    msgs = read_table(spark, data_dir, "messages")
    out = ops.apply_events(msgs, read_table(spark, data_dir, "message_events"))
    full = msgs.drop("lu").join(out.select("id", "lu"), "id", "inner")
    full.write.mode("overwrite").parquet(out_dir)
    return ignored_message_events(spark, data_dir)


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unread_counts(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "app_users"))


def conversation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.conversation_rollup(read_table(spark, data_dir, "messages"))


def conversation_day_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_separators(read_table(spark, data_dir, "messages"))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_directory(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "user_roles"))


def account_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.account_status_counts(read_table(spark, data_dir, "app_users"))
