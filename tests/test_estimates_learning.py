"""Bounded-error estimates against exact answers, and the learned jobs against
held-out accuracy and a planted match, on the test tables and made-up rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from dropyard.operators import learning as L
from dropyard.operators import matching as M
from dropyard.operators import reports as R
from dropyard.sources.tables import Tables
from tests.builders import table, ts


def test_distinct_customers_within_bounds(spark, root):
    for folder in ("sf0.01", "odd"):
        orders = Tables(spark, f"{root}/{folder}").shop_orders
        got = {r["created_day"]: (r["orders"], r["customers"]) for r in R.distinct_customers_by_day(orders).collect()}
        rows = orders.select("created_day", "customer_email").collect()
        exact: dict = {}
        counts: dict = {}
        for r in rows:
            counts[r["created_day"]] = counts.get(r["created_day"], 0) + 1
            e = (r["customer_email"] or "").strip().lower()
            if e:
                exact.setdefault(r["created_day"], set()).add(e)
        for day, n in counts.items():
            want = len(exact.get(day, ()))
            assert got[day][0] == n
            if want < 100:
                assert got[day][1] == want
            else:
                assert abs(got[day][1] - want) <= 0.05 * want


def test_order_value_quantiles_rank_error(spark, root):
    orders = Tables(spark, f"{root}/sf0.01").shop_orders
    got = {r["currency"]: r for r in R.order_value_quantiles(orders).collect()}
    values: dict = {}
    for r in orders.select("currency", "current_total_price", "total_price").collect():
        v = r["current_total_price"] if r["current_total_price"] is not None else (r["total_price"] or 0)
        values.setdefault(r["currency"], []).append(float(v))
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cur]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cur][col]
            frac = sum(1 for x in vals if x <= v) / n
            assert abs(frac - q) <= 0.01 + 1.0 / n
            assert vals[0] <= v <= vals[-1]


def test_outcome_model_learns_a_planted_signal(spark):
    rng = random.Random(3)
    products = table(spark, "products", [
        {"product_id": i, "sku": f"P-{i}", "supplier_item_id": f"I{i}", "supplier_url": "https://supplier.example",
         "is_active": True, "buy_price": Decimal("10.00")} for i in range(20)
    ])
    lines, tasks = [], []
    for i in range(3000):
        sku = rng.randrange(20)
        bad = sku < 5  # made up: five SKUs fail most of the time
        fail = rng.random() < (0.85 if bad else 0.1)
        state = ("failed" if fail else "purchased") if i < 2500 else "queued"
        lines.append({"line_id": i, "order_id": 1, "line_key": str(i), "sku": f"P-{sku}", "quantity": 1, "price": Decimal("20.00")})
        tasks.append({"task_id": i, "task_key": f"k{i}", "order_id": 1, "line_id": i, "quantity": 1, "state": state,
                      "created_at": ts(0), "updated_at": ts(1)})
    orders = table(spark, "shop_orders", [{"order_id": 1, "order_key": "o", "total_price": Decimal("20.00")}])
    out = L.task_outcome_model(table(spark, "purchase_tasks", tasks), table(spark, "order_lines", lines), orders, products)
    rows = out.collect()
    assert len(rows) == 500
    assert rows[0]["held_out_auc"] > 0.8
    risky = [r["fail_probability"] for r in rows if r["sku_norm"] in {f"P-{i}" for i in range(5)}]
    safe = [r["fail_probability"] for r in rows if r["sku_norm"] not in {f"P-{i}" for i in range(5)}]
    assert sum(risky) / len(risky) > sum(safe) / len(safe) + 0.3


def test_sku_suggestions_find_the_near_spelling(spark):
    products = table(spark, "products", [
        {"product_id": 1, "sku": "TR-00005", "product_name": "Ceramic Tea Kettle", "supplier_item_id": "a",
         "supplier_url": "u", "is_active": True},
        {"product_id": 2, "sku": "OD-00031", "product_name": "Granite Wall Hook", "supplier_item_id": "b",
         "supplier_url": "u", "is_active": True},
        {"product_id": 3, "sku": "TR-0005X", "product_name": "Old Kettle", "supplier_item_id": "c",
         "supplier_url": "u", "is_active": False},
    ])
    lines = table(spark, "order_lines", [
        {"line_id": 1, "order_id": 1, "line_key": "1", "sku": "TR-0005", "title": "Ceramic Tea Kettle"},
        {"line_id": 2, "order_id": 1, "line_key": "2", "sku": "tr-00005", "title": "Ceramic Tea Kettle"},
    ])
    got = M.sku_match_suggestions(lines, products).collect()
    best = [r for r in got if r["sku_norm"] == "TR-0005" and r["rank"] == 1]
    assert best and best[0]["product_id"] == 1
    assert all(r["product_id"] != 3 for r in got)  # inactive products are never suggested
    assert all(r["sku_norm"] != "TR-00005" for r in got)  # mapped SKUs need no suggestion


def test_sku_suggestions_use_every_title(spark):
    # Made-up rows: the SKU's rarer title is the one that names a product.
    products = table(spark, "products", [
        {"product_id": i, "sku": f"Q{i}{i}{i}", "product_name": name, "supplier_item_id": "a", "supplier_url": "u", "is_active": True}
        for i, name in enumerate(["Blue Lamp Shade", "Oak Shelf", "Oak Shelf", "Oak Shelf", None])
    ])
    lines = table(spark, "order_lines", [
        {"line_id": i, "order_id": i, "line_key": "1", "sku": "zz-9", "title": t}
        for i, t in enumerate(["Sale", "Sale", None, "Lamp shade, blue"])
    ])
    got = M.sku_match_suggestions(lines, products).collect()
    assert [(r["product_id"], r["similarity"], r["title"], r["lines"]) for r in got] == [(0, 0.5, "Lamp shade, blue", 4)]


def test_similar_sets_finds_all_pairs(spark):
    rng = random.Random(5)
    sets = [sorted(rng.sample("abcdefghij", rng.randint(1, 6))) for _ in range(120)]
    rows = spark.createDataFrame([(str(i), s) for i, s in enumerate(sets)], "text string, tokens array<string>")
    got = {(int(r[0]), int(r[1])) for r in M.similar_sets(rows, rows, 0.6).collect()}
    assert got == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
                   if 10 * len({*a} & {*b}) >= 6 * len({*a} | {*b})}


def test_a_past_task_does_not_see_its_own_outcome(spark):
    rows = [(i, "A", float(i == 3), i % L.FOLDS) for i in range(10)]
    past = spark.createDataFrame(rows, "task_id long, sku_norm string, label double, fold int")
    rates = {r["task_id"]: r["sku_fail_rate"] for r in L.with_sku_rate(past, past).collect()}
    assert rates[3] == rates[8] == 0  # they share a fold
    assert all(abs(rates[i] - 1 / 8) < 1e-9 for i in range(10) if i not in (3, 8))
