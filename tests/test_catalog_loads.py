"""Catalog loads, made up for the tests, with the expected rows written out."""

from __future__ import annotations

from decimal import Decimal

from dropyard.operators import catalog as C
from tests.builders import table, ts


def loads(spark, *bodies, mode="file"):
    return table(spark, "catalog_loads", [
        {"load_id": i, "received_at": ts(i), "mode": mode, "file_name": "made-up.json", "body": b} for i, b in enumerate(bodies, 1)])


def picked(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_text_fields_keep_numbers_as_written(spark):
    body = r"""{"products": [
        {"sku": 12.50, "asin": 1e3, "amazon_url": 100.0, "product_name": "7 \"1.50\" \\", "buy_price": 12.50, "sell_price": "3.999", "notes": -0.10},
        7, null,
        {"sku": "007", "asin": "B0", "is_active": 0, "stock_status": null, "buy_price": 1e1},
        {"is_active": 0.0}, {"is_active": "no"}, {"is_active": 2}, {"is_active": null}, {"is_active": "0"}, {"is_active": []}
    ]}"""
    rows = {r["position"]: r for r in C.read_catalog_public(loads(spark, body)).collect()}
    assert sorted(rows) == [0, 3, 4, 5, 6, 7, 8, 9]
    first, second = rows[0], rows[3]
    assert [first[c] for c in ("sku", "asin", "amazon_url", "product_name", "notes")] == ["12.50", "1e3", "100.0", '7 "1.50" \\', "-0.10"]
    assert (first["buy_price"], first["sell_price"], first["is_active"]) == (Decimal("12.50"), Decimal("4.00"), True)
    assert (second["sku"], second["buy_price"], second["stock_status_absent"], second["notes_absent"]) == ("007", Decimal("10.00"), False, True)
    assert [rows[i]["is_active"] for i in (3, 4, 5, 6, 7, 8, 9)] == [False, False, True, True, False, True, False]


def test_broken_bodies_are_errors_and_give_no_rows(spark):
    bodies = [None, '[{"sku": 1}', '[{"sku": 01}]', '[{"sku": 1.}]', '{"products": 5}', '"x', "7", "[]", '[{"sku": "' + "a\\n" * 20_000 + '"}]']
    df = loads(spark, *bodies)
    assert picked(C.catalog_load_errors(df), "load_id", "error") == [
        (1, "missing"), (2, "unparseable"), (3, "unparseable"), (4, "unparseable"), (5, "unparseable"), (6, "unparseable"), (7, "unparseable")]
    assert picked(C.read_catalog_public(df), "load_id", "position") == [(9, 0)]


FILE = """[{"sku": " a b ", "amazon_url": " https://supplier.example/1 "},
          {"sku": "c", "asin": " B0C ", "amazon_url": "https://supplier.example/2", "stock_status": null, "notes": "n"},
          {"sku": " ", "asin": "B0D", "amazon_url": "https://supplier.example/3"}, {"sku": "e", "asin": "B0E"}, "no object"]"""


def test_files_and_imports_need_different_fields(spark):
    cols = ["sku", "supplier_item_id", "supplier_url", "stock_status", "notes"]
    assert picked(C.clean_catalog(loads(spark, FILE)), *cols) == [
        ("AB", "AB", "https://supplier.example/1", "in_stock", ""), ("C", "B0C", "https://supplier.example/2", None, "n")]
    assert picked(C.clean_catalog(loads(spark, FILE, mode="api")), *cols) == [
        ("", "B0D", "https://supplier.example/3", "in_stock", ""), ("C", " B0C ", "https://supplier.example/2", None, "n")]
    assert picked(C.import_report(loads(spark, FILE, None)), "load_id", "error", "elements", "imported", "skipped") == [
        (1, None, 5, 2, 2), (2, "missing", 0, 0, 0)]


def product(sku, price):
    return f'{{"sku": "{sku}", "amazon_url": "https://supplier.example/{sku}", "buy_price": {price}}}'


def test_price_history_lists_changes_only(spark):
    df = loads(spark, f"[{product('a', 1)}, {product('b', 5)}]", f"[{product('A', 1)}, {product('b', 6)}, {product('b', 5)}]", f"[{product('a', 2)}]")
    got = picked(C.catalog_price_history(df), "sku", "load_id", "position", "buy_price", "previous_buy_price")
    price = lambda n: None if n is None else Decimal(n).quantize(Decimal("0.01"))
    assert got == sorted([(s, i, p, price(new), price(old)) for s, i, p, new, old in [
        ("A", 1, 0, 1, None), ("B", 1, 1, 5, None), ("B", 2, 1, 6, 5), ("B", 2, 2, 5, 6), ("A", 3, 0, 2, 1)]], key=repr)


def test_last_row_of_a_sku_wins_and_nothing_is_deleted(spark):
    stored = table(spark, "products", [
        {"product_id": 5, "sku": "A", "supplier_item_id": "old", "supplier_url": "old", "is_active": False, "product_name": "Old"},
        {"product_id": 6, "sku": "GONE", "supplier_item_id": "g", "supplier_url": "g", "is_active": True}])
    df = loads(spark, f"[{product('a', 1)}, {product('new', 3)}]", f"[{product('a', 2)}]")
    got = {r["sku"]: r for r in C.upsert_catalog(stored, df).collect()}
    assert sorted(got) == ["A", "GONE", "NEW"]
    assert (got["A"]["product_id"], got["A"]["buy_price"], got["A"]["is_active"], got["A"]["product_name"]) == (5, Decimal("2.00"), True, None)
    assert got["GONE"]["supplier_url"] == "g" and got["NEW"]["product_id"] > 6


def test_only_unmapped_tasks_with_an_active_product_are_repaired(spark):
    products = table(spark, "products", [
        {"product_id": 1, "sku": "A", "supplier_item_id": "B0A", "supplier_url": "https://supplier.example/a", "is_active": True},
        {"product_id": 2, "sku": "OFF", "supplier_item_id": "B0F", "supplier_url": "u", "is_active": False}])
    skus = {1: " a", 2: "off", 3: None, 4: "a"}
    lines = table(spark, "order_lines", [{"line_id": i, "line_key": str(i), "order_id": 1, "sku": s} for i, s in skus.items()])
    tasks = table(spark, "purchase_tasks", [
        {"task_id": i, "task_key": str(i), "order_id": 1, "line_id": i, "quantity": 1, "state": "failed" if i == 4 else "needs_mapping",
         "error_message": "none", "created_at": ts(0), "updated_at": ts(0)} for i in skus])
    done = C.apply_task_changes(tasks, C.repair_mappings(tasks, lines, products, ts(9)))
    assert picked(done, "task_id", "state", "supplier_item_id", "error_message") == [
        (1, "queued", "B0A", None), (2, "needs_mapping", None, "none"), (3, "needs_mapping", None, "none"), (4, "failed", None, "none")]
