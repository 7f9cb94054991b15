"""Messages: read/delete events, unread counts, conversation rollups and day separators.

Conversations are unordered user pairs. Rollups are plain aggregations with
map-side partial aggregation, so a pair holding most messages costs no more
than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ranking import along_groups

READ, READ_CONVERSATION, DELETE = "read", "read_conversation", "delete"


def dedupe_events(events: DataFrame) -> DataFrame:
    """Rows repeating an event id are copies: keep one."""
    return events.dropDuplicates(["event_id"])


def apply_events(messages: DataFrame, events: DataFrame) -> DataFrame:
    """The messages after the events.

    Reads only ever set ``lu`` to 1, so their order does not matter: single
    reads join on the message id and must come from the recipient; a
    conversation read is reduced to its latest time per (reader, other) pair
    before it meets the messages; deletes must come from the author.
    """
    ev = dedupe_events(events)
    m = messages.select("id", "expediteur_id", "destinataire_id", "date_envoi", "lu")
    reads = ev.filter(F.col("event_type") == READ).select(F.col("message_id").alias("id"), F.col("user_id").alias("_u"))
    read_ok = reads.join(m.select("id", "destinataire_id"), "id").filter(F.col("_u") == F.col("destinataire_id")).select("id").distinct()
    conv = ev.filter(F.col("event_type") == READ_CONVERSATION).groupBy(
        F.col("user_id").alias("destinataire_id"), F.col("other_user_id").alias("expediteur_id")
    ).agg(F.max("event_ts").alias("_upto"))
    conv_ok = m.join(conv, ["expediteur_id", "destinataire_id"]).filter(F.col("date_envoi") <= F.col("_upto")).select("id")
    dels = ev.filter(F.col("event_type") == DELETE).select(F.col("message_id").alias("id"), F.col("user_id").alias("_u"))
    del_ok = dels.join(m.select("id", "expediteur_id"), "id").filter(F.col("_u") == F.col("expediteur_id")).select("id").distinct()
    newly_read = read_ok.unionByName(conv_ok).distinct().withColumn("_read", F.lit(1))
    out = (
        m.join(del_ok, "id", "left_anti")
        .join(newly_read, "id", "left")
        .select("id", "expediteur_id", "destinataire_id", F.greatest(F.col("lu"), F.coalesce(F.col("_read"), F.lit(0))).cast("int").alias("lu"))
    )
    return out


def ignored_events(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Number of events that changed no message, by cause: five rows, also where a number is 0.

    Events take effect in order of time and id. A message changes at most
    twice, at its first deletion by the author and at the first read by the
    recipient before that, so these two decide for every other event.
    """
    key = F.struct(F.col("event_ts").alias("t"), F.col("event_id").alias("e"))
    ev = dedupe_events(events).withColumn("key", key)
    known = messages.select(F.col("id").alias("message_id"), "expediteur_id", "destinataire_id", "date_envoi", "lu")
    single = ev.filter(F.col("event_type").isin(READ, DELETE)).join(known, "message_id", "left")
    actor = F.when(F.col("event_type") == READ, F.col("destinataire_id")).otherwise(F.col("expediteur_id"))
    single = single.withColumn("cause", F.when(actor.isNull(), "unknown_message").when(actor != F.col("user_id"), "wrong_user"))
    firsts = single.filter("cause is null").groupBy("message_id").agg(
        F.min(F.when(F.col("event_type") == DELETE, F.col("key"))).alias("deleted"), F.min(F.when(F.col("event_type") == READ, F.col("key"))).alias("read")
    )
    # the next reading of the conversation after a message was sent is carried back to it
    reads = ev.filter((F.col("event_type") == READ_CONVERSATION) & F.col("other_user_id").isNotNull()).select(
        F.col("user_id").alias("reader"), F.col("other_user_id").alias("writer"), F.col("event_ts").alias("t"), F.lit(1).alias("ord"), F.col("event_id").alias("ref"), "key"
    )
    sent = known.filter("lu = 0").select(
        F.col("destinataire_id").alias("reader"), F.col("expediteur_id").alias("writer"), F.col("date_envoi").alias("t"), F.lit(0).alias("ord"), F.col("message_id").alias("ref"),
        F.lit(None).cast(reads.schema["key"].dataType).alias("key"),
    )
    timeline = along_groups(reads.unionByName(sent), ["reader", "writer"], [F.desc("t"), F.desc("ord"), F.desc("ref")], ["key"])
    unread = timeline.filter("ord = 0").select(F.col("ref").alias("message_id"), F.col("key").alias("whole"))
    first_read = unread.join(firsts, "message_id", "left").select(F.least("read", "whole").alias("key"), "deleted").filter("key is not null and (deleted is null or key < deleted)")
    changing = first_read.select("key.e").union(firsts.filter("deleted is not null").select("deleted.e")).distinct()
    n_changing = changing.agg(F.count(F.lit(1)).alias("changed"))
    causes = single.agg(*[F.count_if(F.col("cause") == c).alias(c) for c in ("unknown_message", "wrong_user")])
    kinds = ev.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.coalesce(F.col("event_type").isin(READ, READ_CONVERSATION, DELETE), F.lit(False))).alias("unknown_type"))
    all_rows = events.agg(F.count(F.lit(1)).alias("rows"))
    counts = all_rows.crossJoin(kinds).crossJoin(causes).crossJoin(n_changing).select(  # one row each
        (F.col("rows") - F.col("n")).alias("repeated"), "unknown_type", "unknown_message", "wrong_user",
        (F.col("n") - F.col("unknown_type") - F.col("unknown_message") - F.col("wrong_user") - F.col("changed")).alias("already_done"),
    )
    return counts.unpivot([], counts.columns, "cause", "n")


def unread_counts(messages: DataFrame, users: DataFrame) -> DataFrame:
    unread = messages.filter(F.col("lu") == 0).groupBy(F.col("destinataire_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("unread")
    )
    return users.select(F.col("id").alias("user_id")).join(unread, "user_id", "left").select(
        "user_id", F.coalesce(F.col("unread"), F.lit(0)).cast("long").alias("unread")
    )


def _pair(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "user_a": F.least("expediteur_id", "destinataire_id"),
            "user_b": F.greatest("expediteur_id", "destinataire_id"),
        }
    )


def conversation_rollup(messages: DataFrame) -> DataFrame:
    m = _pair(messages)
    latest = F.max_by(F.struct("id", "contenu", "date_envoi"), F.struct("date_envoi", "id"))
    agg = m.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_messages"),
        latest.alias("_last"),
        F.count_if((F.col("destinataire_id") == F.col("user_a")) & (F.col("lu") == 0)).alias("unread_a"),
        F.count_if((F.col("destinataire_id") == F.col("user_b")) & (F.col("lu") == 0)).alias("unread_b"),
    )
    return agg.select(
        "user_a", "user_b", F.col("n_messages").cast("long"),
        F.col("_last.id").alias("last_message_id"), F.col("_last.contenu").alias("last_contenu"),
        F.col("_last.date_envoi").alias("last_date"),
        F.col("unread_a").cast("long"), F.col("unread_b").cast("long"),
    )


def day_separators(messages: DataFrame) -> DataFrame:
    """``new_day`` marks the first message of each (conversation, UTC day).

    Messages are ordered by (date_envoi, id) and days follow that order, so
    the message opening a new day is exactly the earliest of its
    (conversation, day) group: an aggregation, not a window over a whole
    conversation.
    """
    # the UTC calendar day, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("date_envoi")) / 86400).cast("int"))
    m = _pair(messages).withColumn("day", utc_day)
    firsts = m.groupBy("user_a", "user_b", "day").agg(
        F.min_by(F.col("id"), F.struct("date_envoi", "id")).alias("id")
    ).select("id", F.lit(True).alias("_first"))
    return m.join(firsts, "id", "left").select("id", "day", F.coalesce(F.col("_first"), F.lit(False)).alias("new_day"))


def user_directory(users: DataFrame, roles: DataFrame) -> DataFrame:
    active = users.agg(F.count_if(F.col("statut") == "actif").alias("_active"))
    r = roles.select(F.col("id").alias("role_id"), "nom_role")
    out = users.join(r, "role_id", "inner").crossJoin(F.broadcast(active))
    n = F.col("_active") - F.when(F.col("statut") == "actif", 1).otherwise(0)
    return out.select("id", "login", "prenom", "nom", "statut", "nom_role", n.cast("long").alias("n_recipients"))


def account_status_counts(users: DataFrame) -> DataFrame:
    return users.groupBy("statut").agg(F.count(F.lit(1)).alias("n"))


def audit_sends(messages: DataFrame, status_changes: DataFrame, users: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each message with the recipient's account status when it was sent, and whether the sending rules allow it.

    ``status_changes`` has ``user_id``, ``ts``, ``ord``, ``ref_id`` and the new
    ``statut``. Messages and changes are sorted together by user and time, and
    the last status is carried to the messages after it, also from one task to
    the next. So no message meets more than one change, and a user who gets
    most messages is spread over tasks.
    """
    changes = status_changes.select(
        "user_id", "ts", F.col("ord").cast("int").alias("ord"), F.coalesce("ref_id", F.lit(-1)).alias("ref"), "statut", F.lit(None).cast("long").alias("sender")
    )
    sent = messages.select(
        F.col("destinataire_id").alias("user_id"), F.col("date_envoi").alias("ts"), F.lit(9).alias("ord"), F.col("id").alias("ref"),
        F.lit(None).cast("string").alias("statut"), F.col("expediteur_id").alias("sender"),
    )
    order = [F.col("ts").asc(), F.col("ord").asc(), F.col("ref").asc()]
    timeline = along_groups(changes.unionByName(sent), ["user_id"], order, ["statut"], num_partitions=num_partitions)
    known = users.select(F.col("id").alias("user_id"), F.col("statut").alias("stored"))
    found = timeline.filter("ord = 9").join(known, "user_id", "left").withColumn("recipient_statut", F.when(F.col("stored").isNotNull(), F.coalesce("statut", "stored")))
    reason = (
        F.when(F.col("sender") == F.col("user_id"), "self")
        .when(F.col("recipient_statut").isNull(), "unknown_recipient")
        .when(F.col("recipient_statut") != "actif", "recipient_not_active")
    )
    return found.select(F.col("ref").alias("id"), "recipient_statut", reason.isNull().alias("accepted"), reason.alias("reason"))
