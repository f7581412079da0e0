"""Worker reports, heartbeat folding, liveness, current task and read marks, on
small made-up inputs, checked against direct Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from dropyard.operators import updates as U
from dropyard.operators import workers as W
from tests.builders import table, ts


def test_task_updates_last_accepted_wins_in_any_split(spark):
    tasks = table(spark, "purchase_tasks", [{"task_id": i, "task_key": f"k{i}", "order_id": 1, "line_id": i,
                                              "quantity": 1, "state": "queued", "created_at": ts(0),
                                              "updated_at": ts(0)} for i in (1, 2, 3)])
    rows = [
        {"seq": 1, "received_at": ts(1), "task_id": 1, "state": "processing_cart", "last_action": "a"},
        {"seq": 2, "received_at": ts(2), "task_id": 1, "state": "  purchased ", "supplier_order_id": "PO-1"},
        {"seq": 3, "received_at": ts(3), "task_id": 1, "state": "   "},
        {"seq": 4, "received_at": ts(4), "task_id": 2, "state": "failed", "error_message": "card declined: payment"},
        {"seq": 5, "received_at": ts(5), "task_id": 99, "state": "failed"},
        {"seq": 6, "received_at": ts(6), "task_id": 3, "state": None},
        {"seq": 4, "received_at": ts(4), "task_id": 2, "state": "failed", "error_message": "card declined: payment"},
    ]
    whole = {r["task_id"]: tuple(r) for r in U.apply_task_updates(tasks, table(spark, "task_updates", rows)).collect()}
    assert set(whole) == {1, 2}
    assert whole[1][1:5] == ("purchased", None, "PO-1", None)
    for cut in (2, 4):
        first = U.apply_task_updates(tasks, table(spark, "task_updates", rows[:cut]))
        second = U.apply_task_updates(tasks, table(spark, "task_updates", rows[cut:]))
        merged = {r["task_id"]: tuple(r) for r in first.collect()}
        merged.update({r["task_id"]: tuple(r) for r in second.collect()})
        assert merged == whole
    rejects = {r["seq"]: r["reason"] for r in U.task_update_rejects(table(spark, "task_updates", rows), tasks).collect()}
    assert rejects == {3: "state_required", 5: "unknown_task", 6: "state_required"}
    kinds = {r["seq"]: (r["event_type"], r["resolves"]) for r in U.classify_task_updates(table(spark, "task_updates", rows)).collect()}
    assert kinds[1] == ("fulfillment_started", False)
    assert kinds[2] == (None, False)  # padded state raises nothing
    assert kinds[4] == ("payment_failed", False)
    assert kinds[5] == ("fulfillment_failed", False)


def fold_in_python(beats: list[dict]) -> dict[int, dict]:
    """The heartbeat rules applied one beat at a time, in seq order."""
    out: dict[int, dict] = {}
    seen = set()
    for b in sorted(beats, key=lambda r: r["seq"]):
        if b["seq"] in seen:
            continue
        seen.add(b["seq"])
        try:
            body = json.loads(b["body"])
            if not isinstance(body, dict):
                body = {}
        except ValueError:
            body = {}
        w = out.setdefault(b["worker_id"], {k: None for k in (
            "last_heartbeat_at", "last_action", "last_error", "current_task_id", "current_order_number",
            "current_customer_name", "current_product_name", "current_task_state", "current_task_started_at")})
        clear = bool(body.get("clear_current_task"))
        w["last_heartbeat_at"] = b["received_at"]
        w["last_error"] = body.get("error")
        w["last_action"] = body["action"] if "action" in body else ("Worker idle" if clear else "Heartbeat")
        if clear:
            for k in ("current_task_id", "current_order_number", "current_customer_name", "current_product_name",
                      "current_task_state", "current_task_started_at"):
                w[k] = None
            continue
        tid = body.get("task_id")
        if tid is not None and tid != w["current_task_id"]:
            w["current_task_started_at"] = b["received_at"]
        for src, dst in (("task_id", "current_task_id"), ("order_number", "current_order_number"),
                         ("customer_name", "current_customer_name"), ("product_name", "current_product_name"),
                         ("task_state", "current_task_state")):
            if body.get(src) is not None:
                w[dst] = body[src]
    return out


def test_fold_heartbeats_matches_sequential_fold(spark):
    rng = random.Random(7)
    beats = []
    for seq in range(1, 400):
        worker = 1 if rng.random() < 0.4 else rng.randint(2, 6)  # worker 1 is the busy one
        kind = rng.random()
        if kind < 0.1:
            body = {"clear_current_task": rng.choice([True, 1, "yes", False, 0, "", None])}
        elif kind < 0.15:
            body = '{"task_id": 3'  # truncated on purpose
        else:
            body = {"task_id": rng.choice([None, 1, 2, 3]), "task_state": rng.choice([None, "processing_cart"]),
                    "order_number": rng.choice([None, "#1", "#2"]), "error": rng.choice([None, "oops"])}
            if rng.random() < 0.5:
                body["action"] = rng.choice([None, "Added to cart"])
        beats.append({"seq": seq, "received_at": ts(seq), "worker_id": worker,
                      "body": body if isinstance(body, str) else json.dumps(body)})
    beats.append(dict(beats[10]))  # a landed copy
    want = fold_in_python(beats)
    got = {r["worker_id"]: r.asDict() for r in W.fold_heartbeats(table(spark, "worker_heartbeats", beats)).collect()}
    assert set(got) == set(want)
    for wid, row in want.items():
        g = got[wid]
        for k, v in row.items():
            gv = g[k]
            if isinstance(gv, dt.datetime):
                gv = gv.replace(tzinfo=dt.timezone.utc) if gv.tzinfo is None else gv
            assert gv == v, (wid, k, gv, v)


def test_liveness_threshold(spark):
    as_of = ts(100)
    beats = [
        {"seq": 1, "received_at": as_of - dt.timedelta(seconds=119), "worker_id": 1, "body": "{}"},
        {"seq": 2, "received_at": as_of - dt.timedelta(seconds=120), "worker_id": 2, "body": "{}"},
        {"seq": 3, "received_at": as_of + dt.timedelta(seconds=30), "worker_id": 3, "body": "{}"},
    ]
    folded = W.fold_heartbeats(table(spark, "worker_heartbeats", beats))
    got = {r["worker_id"]: (r["online"], r["age_seconds"]) for r in W.worker_liveness(folded, as_of, 120).collect()}
    assert got == {1: (True, 119), 2: (False, 120), 3: (True, 0)}


def test_current_task_pointer_then_fallback(spark):
    beats = [
        {"seq": 1, "received_at": ts(1), "worker_id": 1, "body": json.dumps({"task_id": 5})},
        {"seq": 2, "received_at": ts(2), "worker_id": 2, "body": json.dumps({"task_id": 6})},
        {"seq": 3, "received_at": ts(3), "worker_id": 3, "body": "{}"},
    ]
    tasks = table(spark, "purchase_tasks", [
        {"task_id": 5, "task_key": "a", "order_id": 1, "line_id": 1, "quantity": 1, "state": "purchased", "created_at": ts(0), "updated_at": ts(1)},
        {"task_id": 6, "task_key": "b", "order_id": 1, "line_id": 2, "quantity": 1, "state": "processing_cart", "created_at": ts(0), "updated_at": ts(5)},
        {"task_id": 7, "task_key": "c", "order_id": 1, "line_id": 3, "quantity": 1, "state": "processing_pay", "created_at": ts(0), "updated_at": ts(9)},
    ])
    hidden = table(spark, "hidden_entries", [{"category": "processing", "task_id": 6, "cleared_at": ts(0)}])
    folded = W.fold_heartbeats(table(spark, "worker_heartbeats", beats))
    got = {r["worker_id"]: (r["task_id"], r["source"]) for r in W.current_task(folded, tasks, hidden).collect()}
    assert got == {1: (5, "pointer"), 2: (7, "fallback"), 3: (7, "fallback")}
    hidden7 = table(spark, "hidden_entries", [{"category": "processing", "task_id": 7, "cleared_at": ts(0)}])
    got = {r["worker_id"]: (r["task_id"], r["source"]) for r in W.current_task(folded, tasks, hidden7).collect()}
    assert got == {1: (5, "pointer"), 2: (6, "pointer"), 3: (None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_heartbeats_matches_sequential_fold_on_landed_log(spark, root, folder):
    from dropyard.sources.tables import Tables

    beats_df = Tables(spark, f"{root}/{folder}").worker_heartbeats
    beats = [r.asDict() for r in beats_df.collect()]
    for b in beats:
        b["received_at"] = b["received_at"].replace(tzinfo=dt.timezone.utc) if b["received_at"].tzinfo is None else b["received_at"]
    want = fold_in_python(beats)
    got = {r["worker_id"]: r.asDict() for r in W.fold_heartbeats(beats_df).collect()}
    assert set(got) == set(want)
    for wid, row in want.items():
        for k, v in row.items():
            gv = got[wid][k]
            if isinstance(gv, dt.datetime) and gv.tzinfo is None:
                gv = gv.replace(tzinfo=dt.timezone.utc)
            if k == "current_task_id" and v is not None and not isinstance(v, bool):
                v = int(v) if float(v).is_integer() else v
            assert gv == v, (wid, k, gv, v)
