import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import  messaging
from tidewater.streaming import login_lockout, unread_badges


def write_files(pdf: pd.DataFrame, out_dir: str, cuts: list[int], start: int = 0, schema=None):
    """Write rows as consecutive files cut at ``cuts`` (row positions), oldest first."""
    os.makedirs(out_dir, exist_ok=True)
    bounds = [0, *cuts, len(pdf)]
    for i in range(len(bounds) - 1):
        chunk = pdf.iloc[bounds[i]:bounds[i + 1]]
        path = os.path.join(out_dir, f"{start + i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
        t = time.time() + start + i
        os.utime(path, (t, t))


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))


def _rows(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d[key]] = {k: (None if isinstance(v, float) and v != v else v) for k, v in d.items()}
    return out


def test_unread_badges_equal_batch(spark, sf001, tmp_out):
    mt = _table(sf001, "messages")
    et = _table(sf001, "message_events")
    m = mt.to_pandas().sort_values(["date_envoi", "id"])
    e = et.to_pandas()
    users = spark.read.parquet(f"{sf001}/app_users.parquet")
    src_m, src_e, state = os.path.join(tmp_out, "m"), os.path.join(tmp_out, "e"), os.path.join(tmp_out, "state")
    # part of both streams arrives, the job stops; the rest arrives and the job resumes
    write_files(m.iloc[: len(m) // 2], src_m, [len(m) // 4], schema=mt.schema)
    write_files(e.iloc[: len(e) // 3], src_e, [], schema=et.schema)
    unread_badges.run(spark, src_m, src_e, users, state)
    write_files(m.iloc[len(m) // 2:], src_m, [], start=10, schema=mt.schema)
    write_files(e.iloc[len(e) // 3:], src_e, [len(e) // 3], start=10, schema=et.schema)
    got = {r.user_id: r.unread for r in unread_badges.run(spark, src_m, src_e, users, state).collect()}
    from tidewater.operators import messages as ops

    after = ops.apply_events(spark.read.parquet(f"{sf001}/messages.parquet"), spark.read.parquet(f"{sf001}/message_events.parquet"))
    want = {r.user_id: r.unread for r in ops.unread_counts(after, users).collect()}
    assert got == want


def _delivered(table, ts_col, id_col):
    """Event-time order, but for events that come up to 9 minutes late."""
    pdf = table.to_pandas()
    late = pd.to_timedelta(pdf[id_col] * 37 % 540, unit="s")
    return pdf.assign(_at=pdf[ts_col] + late).sort_values(["_at", id_col]).drop(columns="_at")


def test_events_too_late_in_their_own_stream_are_set_aside(spark, sf0001, tmp_out):
    users, roles = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("app_users", "user_roles"))
    src_a, src_c, state = (os.path.join(tmp_out, d) for d in ("attempts", "changes", "state"))
    os.makedirs(src_c)
    # sign-in attempts made up for the test
    times = pd.to_datetime(["2025-01-01 12:00", "2025-01-01 11:50", "2025-01-01 11:49"], utc=True)
    pdf = pd.DataFrame({"attempt_id": [1, 2, 3], "attempt_ts": times, "login": "admin", "success": False})
    write_files(pdf, src_a, [1], schema=_table(sf0001, "login_attempts").schema)
    login_lockout.run(spark, src_a, src_c, users, roles, state)
    assert [r.a.attempt_id for r in login_lockout.late_events(spark, state).collect()] == [3]


def _stop_once(monkeypatch, module, name):
    """Make ``module.name`` fail on its first call, as if the job was stopped there."""
    real, calls = getattr(module, name), []

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, stop)


def test_messages_stored_before_a_stop_are_still_counted(spark, sf0001, tmp_out, monkeypatch):
    users = spark.read.parquet(f"{sf0001}/app_users.parquet")
    dirs = []
    for name in ("messages", "message_events"):
        dirs.append(os.path.join(tmp_out, name))
        t = _table(sf0001, name)
        write_files(t.to_pandas(), dirs[-1], [], schema=t.schema)
    state = os.path.join(tmp_out, "state")
    with monkeypatch.context() as patch:
        _stop_once(patch, unread_badges.ops, "apply_events")
        with pytest.raises(Exception, match="stopped for the test"):
            unread_badges.run(spark, *dirs, users, state)
    got = {r.user_id: r.unread for r in unread_badges.run(spark, *dirs, users, state).collect()}
    after = messaging.apply_message_events(spark, sf0001)
    want = {r.destinataire_id: r["count"] for r in after.filter("lu = 0").groupBy("destinataire_id").count().collect()}
    assert sum(want.values()) > 0 and {k: v for k, v in got.items() if v} == want
