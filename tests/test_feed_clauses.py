"""Order feeds on small messages made up for the tests, with the expected values written out."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dropyard.operators import ingest as I
from dropyard.operators import reports as R
from tests.builders import empty, page, table, ts, webhook


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"id": 1}', None),
        ('{"id": 1} xyz', "unparseable"),
        ('{"id": 1}{"id": 2}', "unparseable"),
        ('{"id": 1}, "end"] xyz', "unparseable"),
        ('{"id": 1', "unparseable"),
        ("[1]", "unparseable"),
        ('{"id": " "}', "missing_id"),
        ('{"id": 1, "id": 2}', None),
        ('{"id": 1, "total_price": "N/A"}', "bad_amount"),
        ('{"id": 1, "line_items": [{"quantity": "two"}]}', "bad_quantity"),
    ],
)
def test_webhook_reasons(spark, body, reason):
    assert [r["reason"] for r in I.webhook_rejects(table(spark, "order_webhooks", [webhook(1, body)])).collect()] == [reason]


def test_webhook_values(spark):
    order = {"id": 7, "name": "#1007", "total_price": "12.5", "currency": "EUR", "financial_status": "paid", "tags": "a, b,,",
             "line_items": [{"id": 1, "quantity": 2}, {"id": 2, "quantity": "3"}]}
    row = I.normalize_webhook_versions(table(spark, "order_webhooks", [webhook(1, order)])).collect()[0]
    assert (row["order_key"], row["total_price"], row["currency"]) == ("7", Decimal("12.50"), "EUR")
    assert (row["financial_status"], row["fulfillment_status"]) == ("PAID", "UNFULFILLED")
    assert (row["tags"], row["item_count"]) == (["a", "b"], 5)


def test_paged_values_and_stop(spark):
    node = {"id": "gid://shop/Order/9", "legacyResourceId": "9", "name": "#1009", "displayFinancialStatus": "PAID",
            "currentTotalPriceSet": {"shopMoney": {"amount": "3.10", "currencyCode": "GBP"}}}
    pages = table(spark, "order_pages", [page(1, 5, 1, [node], "false"), page(2, 5, 2, [node], True)])
    assert {r["seq"]: r["taken"] for r in I.read_order_pages(pages).collect()} == {1: True, 2: False}
    rows = I.normalize_paged_versions(pages).collect()
    assert [(r["order_key"], r["total_price"], r["currency"], r["item_count"]) for r in rows] == [("9", Decimal("3.10"), "GBP", 0)]


def test_search_ignores_case_of_every_letter(spark):
    orders = table(spark, "shop_orders", [{"order_id": i, "order_key": str(i), "customer_name": n} for i, n in enumerate(["Ida Straße", "STRAẞE", "İpek"])])
    for term in ("STRASSE", "straße", "Strasse", "STRAẞE"):
        assert R.search_orders(orders, term).count() == 2
    for term in ("İpek", "İpek".lower(), "İPEK"):
        assert R.search_orders(orders, term).count() == 1


def test_late_pages_equal_early_ones(spark, monkeypatch):
    orders = table(spark, "shop_orders", [{"order_id": i, "order_key": str(i), "created_at": ts(i % 3) if i % 4 else None} for i in range(23)])
    tasks, hidden = empty(spark, "purchase_tasks"), empty(spark, "hidden_entries")
    pages = [[tuple(r) for r in R.page_orders(orders, tasks, hidden, n, 10).orderBy("position").collect()] for n in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 3, 0]
    monkeypatch.setattr(R, "FIRST_ROWS", 0)
    assert [[tuple(r) for r in R.page_orders(orders, tasks, hidden, n, 10).orderBy("position").collect()] for n in (1, 2, 3, 4)] == pages
