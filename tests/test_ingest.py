"""Order ingest on small made-up inputs: signatures, quarantine reasons, both
feed normalizers, merges, task creation and alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dropyard.functions.crypto import hmac_sha256_base64
from dropyard.operators import ingest as I
from dropyard.plans.ingest import State, batch_summary, run_order_batch
from tests.builders import empty, page, sign, table, webhook


def state(spark, products=None, orders=None):
    return State(
        orders if orders is not None else empty(spark, "shop_orders"),
        empty(spark, "order_lines"),
        empty(spark, "purchase_tasks"),
        products if products is not None else empty(spark, "products"),
        empty(spark, "notifications"),
    )


def test_hmac_matches_known_vector(spark):
    df = spark.createDataFrame([(bytearray(b'{"id":1}'),)], "body binary")
    got = df.select(hmac_sha256_base64(F.col("body"), b"fixture-key").alias("s")).first()["s"]
    assert got == "P2VugS9xiqNR5G8+/oCCGx33OEbpnJzj5AnR/PTXy90="
    assert got == sign(b'{"id":1}', b"fixture-key")


def test_no_filter_parses_payloads_again(spark):
    hooks, pages = table(spark, "order_webhooks", [webhook(1, {"id": 1})]), table(spark, "order_pages", [page(2, 1, 1, [{"id": "2"}], False)])
    versions = I.order_versions(hooks, pages)
    plan = versions._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "variant" in line.lower()]
    assert {r["order_key"] for r in versions.select("order_key").collect()} == {"1", "2"}


def test_webhook_rejects_give_first_failing_reason(spark):
    good = {"id": 1, "total_price": "10.00", "line_items": [{"id": 1, "quantity": 2}]}
    rows = [
        webhook(1, good),
        webhook(2, good, signature="not-a-signature"),
        webhook(3, '{"id": 3, "total_pr'),  # truncated on purpose
        webhook(4, {"id": "  ", "total_price": "1"}),
        webhook(5, {"id": 5, "total_price": "N/A"}),
        webhook(6, {"id": 6, "current_subtotal_price": "12,50"}),
        webhook(7, {"id": 7, "line_items": [{"quantity": "two"}]}),
        webhook(8, {"id": 8, "line_items": [{"quantity": 0}, {"quantity": None}, {"quantity": "3"}]}),
        webhook(9, {"id": 9}, signature=None),
        webhook(1, good),  # a landed copy of seq 1
    ]
    out = {r["seq"]: (r["accepted"], r["reason"]) for r in I.webhook_rejects(table(spark, "order_webhooks", rows)).collect()}
    assert out == {
        1: (True, None),
        2: (False, "bad_signature"),
        3: (False, "unparseable"),
        4: (False, "missing_id"),
        5: (False, "bad_amount"),
        6: (False, "bad_amount"),
        7: (False, "bad_quantity"),
        8: (True, None),
        9: (False, "bad_signature"),
    }


def test_no_secret_rejects_everything(spark):
    w = table(spark, "order_webhooks", [webhook(1, {"id": 1})])
    assert [r["valid"] for r in I.verify_signatures(w, secret=None).collect()] == [False]


def test_single_signed_webhook_creates_order_task_and_alert(spark):
    order = {"id": 123, "order_number": 1407, "total_price": "33.16", "currency": "USD", "financial_status": "paid",
             "fulfillment_status": None, "created_at": "2026-07-15T01:00:00Z",
             "line_items": [{"id": 9, "sku": "B000TEST", "quantity": 1, "price": "33.16"}]}
    w = table(spark, "order_webhooks", [webhook(1, order)])
    b = run_order_batch(state(spark), w, None)
    o = b.orders.collect()
    assert len(o) == 1 and o[0]["total_price"] == Decimal("33.16")
    assert (o[0]["financial_status"], o[0]["fulfillment_status"]) == ("PAID", "UNFULFILLED")
    t = b.new_tasks.collect()
    assert [(r["task_key"], r["state"], r["error_message"]) for r in t] == [
        ("123:9", "needs_mapping", "SKU B000TEST not in products.json catalog")
    ]
    assert [r["event_type"] for r in b.events.collect()] == ["order_placed"]
    assert b.notifications.count() == 1


def test_last_arrival_wins_and_first_arrival_fixes_tasks(spark):
    products = table(spark, "products", [{"product_id": 1, "sku": "A", "supplier_item_id": "Z",
                                          "supplier_url": "https://supplier.example/a", "is_active": True}])
    v1 = {"id": 7, "total_price": "20.00", "tags": "a, b,,c ",
          "line_items": [{"id": 1, "sku": " a\t", "quantity": 2}, {"id": 2, "sku": None, "quantity": 0}]}
    v2 = {"id": 7, "total_price": "10.00", "cancelled_at": "2026-07-10T13:00:00Z",
          "line_items": [{"id": 1, "sku": "a", "quantity": 5}]}
    w = table(spark, "order_webhooks", [webhook(1, v1, 0), webhook(2, v2, 5)])
    b = run_order_batch(state(spark, products), w, None)
    o = b.orders.collect()[0]
    assert o["total_price"] == Decimal("10.00") and o["item_count"] == 5
    lines = {r["line_key"]: r["quantity"] for r in b.lines.collect()}
    assert lines == {"1": 5, "2": 1}
    tasks = {r["task_key"]: (r["quantity"], r["state"], r["supplier_item_id"], r["supplier_url"]) for r in b.new_tasks.collect()}
    assert tasks == {
        "7:1": (2, "queued", "A", "https://supplier.example/a"),
        "7:2": (1, "needs_mapping", None, None),
    }
    events = sorted((r["event_type"], r["event_key"]) for r in b.events.collect())
    assert events == [("order_cancelled", "order:7:cancelled"), ("order_placed", "order:7:created")]
    v = I.normalize_webhook_versions(w).where("seq = 1").first()
    assert v["tags"] == ["a", "b", "c"] and v["item_count"] == 2


def test_feeds_overwrite_each_other(spark):
    node = {"legacyResourceId": "9", "name": "#1",
            "totalRefundedSet": {"shopMoney": {"amount": "5.00", "currencyCode": "USD"}},
            "currentTotalPriceSet": {"shopMoney": {"amount": "30.00", "currencyCode": "USD"}}}
    p = table(spark, "order_pages", [page(1, 1, 1, [node], has_next=False)])
    w = table(spark, "order_webhooks", [webhook(2, {"id": 9, "total_price": "30.00",
                                                    "fulfillments": [{"shipment_status": "Delivered"}]})])
    b = run_order_batch(state(spark), w, p)
    o = b.orders.collect()[0]
    assert o["refunds_total"] == Decimal("0.00") and o["delivery_status"] == "DELIVERED"
    assert o["versions"] == 2 and o["created"]


def test_rerunning_a_batch_changes_nothing(spark):
    w = table(spark, "order_webhooks", [
        webhook(1, {"id": 1, "total_price": "3", "line_items": [{"id": 1, "sku": "X"}]}),
        webhook(2, {"id": 2, "line_items": [{"id": 5}, {"id": 6}]}),
    ])
    first = run_order_batch(state(spark), w, None)
    tasks = empty(spark, "purchase_tasks").unionByName(first.new_tasks)
    again_state = State(first.orders.drop("versions", "created"), first.lines.drop("order_key"), tasks,
                        empty(spark, "products"), first.notifications)
    second = run_order_batch(again_state, w, None)
    assert second.new_tasks.count() == 0
    keys = lambda df: sorted(r["event_key"] for r in df.collect())
    assert keys(second.notifications) == keys(first.notifications)
    assert sorted(r["order_id"] for r in second.orders.collect()) == sorted(r["order_id"] for r in first.orders.collect())
    assert second.lines.count() == first.lines.count()


def test_new_ids_follow_first_arrival_above_stored(spark):
    stored = table(spark, "shop_orders", [{"order_id": 100, "order_key": "old"}])
    w = table(spark, "order_webhooks", [webhook(30, {"id": "b"}), webhook(10, {"id": "a"}), webhook(20, {"id": "old"})])
    merged = I.upsert_orders(stored, I.order_versions(w, None)).collect()
    ids = {r["order_key"]: r["order_id"] for r in merged}
    assert ids["old"] == 100 and 100 < ids["a"] < ids["b"]
    assert {r["order_key"]: r["created"] for r in merged} == {"old": False, "a": True, "b": True}
