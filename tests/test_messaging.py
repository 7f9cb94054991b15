import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tidewater.plans import load_sql, messaging
from tests.oracle import assert_same

JOBS = ["apply_message_events", "unread_counts", "conversation_rollup", "conversation_day_separators",
        "user_directory", "account_status_counts"]


@pytest.mark.parametrize("name", JOBS)
def test_messaging_job_matches_sql(spark, sf001, name):
    assert_same(getattr(messaging, name)(spark, sf001), sf001, load_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_messaging_job_on_odd_rows(spark, odd, name):
    assert_same(getattr(messaging, name)(spark, odd), odd, load_sql(name))


def test_reads_never_undone_and_deletes_only_by_author(spark, sf001, tmp_out):
    before = {r.id: r for r in spark.read.parquet(f"{sf001}/messages.parquet").collect()}
    after = {r.id: r for r in messaging.apply_message_events(spark, sf001).collect()}
    assert all(after[i].lu >= before[i].lu for i in after)
    ignored = {r.cause: r.n for r in messaging.write_message_events(spark, sf001, f"{tmp_out}/m").collect()}
    assert ignored["repeated"] > 0
    assert spark.read.parquet(f"{tmp_out}/m").count() == len(after)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ignored_events_equal_event_by_event_replay(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = pd.read_parquet(f"{data_dir}/messages.parquet").itertuples()
    messages = {m.id: {"from": m.expediteur_id, "to": m.destinataire_id, "sent": m.date_envoi, "read": bool(m.lu), "gone": False} for m in stored}
    by_pair = defaultdict(list)
    for m in messages.values():
        by_pair[m["to"], m["from"]].append(m)
    events = pd.read_parquet(f"{data_dir}/message_events.parquet")
    first = events.drop_duplicates("event_id")
    counts = Counter(repeated=len(events) - len(first))
    for e in first.sort_values(["event_ts", "event_id"]).itertuples():
        if e.event_type not in ("read", "read_conversation", "delete"):
            counts["unknown_type"] += 1
            continue
        if e.event_type == "read_conversation":
            unread = [m for m in by_pair.get((e.user_id, e.other_user_id), []) if m["sent"] <= e.event_ts and not m["read"] and not m["gone"]]
            for m in unread:
                m["read"] = True
            counts["changed" if unread else "already_done"] += 1
            continue
        m = messages.get(e.message_id)
        field, actor = ("read", "to") if e.event_type == "read" else ("gone", "from")
        if m is None:
            counts["unknown_message"] += 1
        elif m[actor] != e.user_id:
            counts["wrong_user"] += 1
        elif m["gone"] or m[field]:
            counts["already_done"] += 1
        else:
            m[field] = True
            counts["changed"] += 1
    got = {r.cause: r.n for r in messaging.ignored_message_events(spark, data_dir).collect()}
    assert got == {c: counts[c] for c in ("repeated", "unknown_type", "unknown_message", "wrong_user", "already_done")}


def test_day_separators_use_utc_days_in_any_session_zone(spark, sf001):
    before = {r.id: (r.day, r.new_day) for r in messaging.conversation_day_separators(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = {r.id: (r.day, r.new_day) for r in messaging.conversation_day_separators(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
