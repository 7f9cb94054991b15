"""Sequential, one-change-at-a-time statement of the change-feed merge."""

from __future__ import annotations

import math
import os
import re

import pandas as pd

FRENCH = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre"]
CARRIED = ["port_chargement", "port_dechargement", "etd", "atd", "eta", "ata", "incoterm", "volume_booked",
           "confirmed_volume", "charged_volume", "transit_time", "frequency", "shipment_status"]


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    if x is pd.NaT or (not isinstance(x, str) and pd.isna(x)):
        return None
    return x


def _stored(x):
    """Stored values as they are (infinities kept); pandas' NaN/NaT read as null."""
    if x is None or (not isinstance(x, str) and pd.isna(x)):
        return None
    return x


def violation(c):
    vols = [_v(c[k]) for k in ("volume_booked", "confirmed_volume", "charged_volume")]
    if any(v is not None and v <= 0 for v in vols):
        return "volume_not_positive"
    etd, eta, atd, ata = (_v(c[k]) for k in ("etd", "eta", "atd", "ata"))
    if etd is not None and eta is not None and etd >= eta:
        return "etd_not_before_eta"
    if atd is not None and ata is not None and atd >= ata:
        return "atd_not_before_ata"
    pc, pd_ = _v(c["port_chargement"]), _v(c["port_dechargement"])
    if pc is not None and pd_ is not None and pc.strip().lower() == pd_.strip().lower():
        return "ports_equal"
    f = _v(c["frequency"])
    if f is not None and not re.fullmatch(r"\d+j", f):
        return "frequency_format"
    i = _v(c["incoterm"])
    if i is not None and i not in ("CIF", "FOB", "CFR", "DAP", "FCA"):
        return "incoterm_invalid"
    s = _v(c["shipment_status"])
    if s is not None and s not in ("Normal", "Cancelled"):
        return "status_invalid"
    return None


def replay(data_dir):
    ships = pd.read_parquet(os.path.join(data_dir, "shipments.parquet"))
    ch = pd.read_parquet(os.path.join(data_dir, "shipment_changes.parquet")).drop_duplicates("change_id")
    reg = pd.read_parquet(os.path.join(data_dir, "vessel_registry.parquet"))
    msg = pd.read_parquet(os.path.join(data_dir, "messages.parquet"))
    referred = set(msg["shipment_id"].dropna().astype("int64"))
    pairs = {(r.nom, r.carrier): int(r.id) for r in reg.itertuples()}
    table = {int(r["id"]): {k: _stored(v) for k, v in r.items()} for r in ships.to_dict("records")}
    decisions = {}
    touched = set()
    new_pairs = set()
    for c in ch.sort_values(["changed_at", "change_id"]).to_dict("records"):
        sid, op = int(c["shipment_id"]), c["op"].strip().lower()
        if op not in ("create", "update", "delete"):
            decisions[c["change_id"]] = "unknown_op"
            continue
        bad = violation(c)
        if bad:
            decisions[c["change_id"]] = bad
            continue
        row = table.get(sid)
        if op == "create":
            if row is not None:
                decisions[c["change_id"]] = "exists"
                continue
            row = {k: None for k in ships.columns}
            row.update(id=sid, createur_id=c["actor_id"], created_at=c["changed_at"])
            table[sid] = row
        elif row is None:
            decisions[c["change_id"]] = "absent"
            continue
        elif row["deleted_at"] is not None:
            decisions[c["change_id"]] = "deleted"
            continue
        elif op == "delete" and sid in referred:
            decisions[c["change_id"]] = "has_messages"
            continue
        decisions[c["change_id"]] = None
        if op == "delete":
            row["deleted_at"], row["deleted_by_id"] = c["changed_at"], c["actor_id"]
            continue
        for k in CARRIED:
            if _v(c[k]) is not None:
                row[k] = _v(c[k])
        if _v(c["vessel_nom"]) is not None and _v(c["carrier"]) is not None:
            key = (c["vessel_nom"], c["carrier"])
            if key not in pairs:
                new_pairs.add(key)
                pairs[key] = None
            row["_pair"] = key
        if op == "update":
            row["updated_at"], row["updated_by_id"] = c["changed_at"], c["actor_id"]
        touched.add(sid)
    top = int(reg["id"].max())
    for i, key in enumerate(sorted(new_pairs)):
        pairs[key] = top + i + 1
    for sid, row in table.items():
        if "_pair" in row:
            row["vessel_id"] = pairs[row.pop("_pair")]
        if sid in touched:
            etd = row["etd"]
            row["month"] = FRENCH[etd.month - 1] if etd is not None else None
            row["year"] = etd.year if etd is not None else None
    return table, decisions
