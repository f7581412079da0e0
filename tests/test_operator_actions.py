"""Operator click replay against a step-by-step simulation, on made-up rows."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from dropyard.operators import lists as L
from dropyard.operators import workers as W
from dropyard.plans.actions import _list_replay, _read_replay
from dropyard.sources.store import materialize
from tests.builders import table, ts


def simulate(t, actions: list[dict]) -> tuple[dict, set]:
    """Apply the clicks one by one; what a clear hides depends on what is hidden at that moment."""
    spark = t.hidden_entries.sparkSession
    workers = materialize(W.fold_heartbeats(t.worker_heartbeats))
    key = lambda r: (r["category"], r["order_id"], r["task_id"])
    hidden = {key(r) for r in t.hidden_entries.collect()}
    affected = {}
    for a in actions:
        mine = {h for h in hidden if h[0] == a["category"]}
        if a["action"] == "clear":
            rows = spark.createDataFrame(sorted(hidden, key=str), "category string, order_id long, task_id long")
            current = W.current_task(workers, t.purchase_tasks, rows)
            members = L.list_members(a["category"], t.shop_orders, t.purchase_tasks, current).collect()
            change = {(a["category"], m["order_id"], m["task_id"]) for m in members} - mine
            hidden |= change
        else:
            change = mine
            hidden -= mine
        affected[a["seq"]] = len(change)
    return affected, hidden


@pytest.mark.parametrize("clicks", ["ccc r ccr cc", "r ccc r c", "c"])
def test_clear_restore_replay_matches_simulation(spark, clicks):
    orders = [{"order_id": i, "order_key": str(i), "fulfillment_status": [None, "FULFILLED", "UNFULFILLED"][i % 3]} for i in range(1, 20)]
    states = ["queued", "needs_mapping", "purchased", "processing_cart", "Queued"]
    tasks = [{"task_id": 100 + i, "task_key": f"k{i}", "order_id": i % 19 + 1, "line_id": i, "quantity": 1, "state": states[i % 5],
              "created_at": ts(0), "updated_at": ts(i)} for i in range(30)]
    beats = [{"seq": i, "received_at": ts(1), "worker_id": i, "body": json.dumps({"task_id": task})} for i, task in ((1, 105), (2, 106))]
    stored = [{"category": "unfulfilled", "order_id": 3, "cleared_at": ts(-1)},
              {"category": "queue", "order_id": 4, "cleared_at": ts(-1)},
              {"category": "processing", "task_id": 105, "cleared_at": ts(-1)}]
    acts = [{"seq": seq, "received_at": ts(seq), "action": {"c": "clear", "r": "restore"}[click], "category": category}
            for seq, (click, category) in enumerate(
                [(c, "processing") for c in clicks.replace(" ", "")] + [(c, "queue") for c in "ccrc"] + [("c", "mapping")])]
    t = SimpleNamespace(
        shop_orders=table(spark, "shop_orders", orders),
        purchase_tasks=table(spark, "purchase_tasks", tasks),
        worker_heartbeats=table(spark, "worker_heartbeats", beats),
        hidden_entries=table(spark, "hidden_entries", stored),
    )
    want_affected, want_hidden = simulate(t, acts)
    affected, hidden = _list_replay(t, table(spark, "operator_actions", acts))
    assert {r["seq"]: r["affected"] for r in affected.collect()} == want_affected
    assert {(r["category"], r["order_id"], r["task_id"]) for r in hidden.collect()} == want_hidden


def test_read_replay_counts_each_change_once(spark):
    notes = table(spark, "notifications", [
        {"notification_id": 1, "event_key": "a", "event_type": "order_placed", "order_id": 10, "created_at": ts(0), "updated_at": ts(0)},
        {"notification_id": 2, "event_key": "b", "event_type": "order_placed", "order_id": 10, "created_at": ts(0), "updated_at": ts(0)},
        {"notification_id": 3, "event_key": "c", "event_type": "fulfillment_failed", "order_id": 10, "created_at": ts(0), "updated_at": ts(0)},
    ])
    acts = table(spark, "operator_actions", [
        {"seq": 1, "received_at": ts(1), "action": "mark_read", "notification_id": 2},
        {"seq": 2, "received_at": ts(2), "action": "mark_order_read", "order_id": 10},
        {"seq": 3, "received_at": ts(3), "action": "mark_all_read"},
        {"seq": 4, "received_at": ts(4), "action": "mark_all_read"},
    ])
    got = {r["seq"]: r["affected"] for r in _read_replay(notes, acts).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0}
