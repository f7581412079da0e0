"""Order and task reports: headline KPIs, per-order task rollups, profit
estimates, best sellers, order lists with search, status filter and paging,
and distribution estimates with bounded error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.functions.columns import (
    clamped,
    DEFAULT_AS_OF,
    as_timestamp,
    fulfilled,
    normalize_sku,
    order_value,
    profit_base,
    utc_date,
)
from dropyard.functions.ids import with_sequential_ids
from dropyard.operators.catalog import price_map
from dropyard.schemas import SUM_MONEY

UNTITLED = "Untitled product"
TASK_LIST_STATES = ("queued", "purchased", "failed", "needs_mapping", "verification_required")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def hidden_orders(hidden: DataFrame, category: str) -> DataFrame:
    """Distinct order ids hidden under ``category``."""
    return hidden.where((F.col("category") == category) & F.col("order_id").isNotNull()).select("order_id").distinct()


def hidden_tasks(hidden: DataFrame, category: str = "processing") -> DataFrame:
    return hidden.where((F.col("category") == category) & F.col("task_id").isNotNull()).select("task_id").distinct()


def _flag(df: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    return df.join(keys.withColumn(name, F.lit(True)), key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


# --------------------------------------------------------------------------- KPIs


def _kpi_measures(as_of) -> list[Column]:
    today = utc_date(as_of_col(as_of))
    return [
        F.count(F.lit(1)).alias("total_orders"),
        _zero(F.sum(order_value())).cast(SUM_MONEY).alias("revenue"),
        _zero(F.sum(F.coalesce("refunds_total", F.lit(0)))).cast(SUM_MONEY).alias("refunds"),
        F.count_if(F.upper("financial_status") == "PAID").alias("paid"),
        F.count_if(fulfilled()).alias("fulfilled"),
        F.count_if(~fulfilled() & ~F.col("_hidden")).alias("unfulfilled_visible"),
        F.count_if(F.upper("delivery_status") == "DELIVERED").alias("delivered"),
        F.count_if(F.col("created_day") == today).alias("orders_today"),
        _zero(F.sum(F.when(F.col("created_day") == today, F.coalesce("item_count", F.lit(0))))).cast("bigint").alias("items_today"),
    ]


def as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_timestamp(as_of)


def order_kpis(orders: DataFrame, hidden: DataFrame, as_of=DEFAULT_AS_OF, group_by: list[str] | None = None) -> DataFrame:
    """The store's headline numbers in one row (or one row per ``group_by`` group)."""
    flagged = _flag(orders, hidden_orders(hidden, "unfulfilled"), "order_id", "_hidden")
    if group_by:
        return flagged.groupBy(*group_by).agg(*_kpi_measures(as_of))
    return flagged.agg(*_kpi_measures(as_of))


def daily_sales(orders: DataFrame) -> DataFrame:
    """KPIs per (created_day, currency); currencies are never converted or merged."""
    return orders.groupBy("created_day", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        _zero(F.sum(order_value())).cast(SUM_MONEY).alias("revenue"),
        _zero(F.sum(F.coalesce("refunds_total", F.lit(0)))).cast(SUM_MONEY).alias("refunds"),
        F.count_if(F.upper("financial_status") == "PAID").alias("paid"),
        F.count_if(fulfilled()).alias("fulfilled"),
        F.count_if(F.upper("delivery_status") == "DELIVERED").alias("delivered"),
        _zero(F.sum(F.coalesce("item_count", F.lit(0)))).cast("bigint").alias("items"),
    )


# --------------------------------------------------------------------------- task counts


def task_state_counts(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("state").agg(F.count(F.lit(1)).alias("tasks"))


def visible_tasks(tasks: DataFrame, hidden: DataFrame) -> DataFrame:
    """Tasks less queued ones of orders hidden from the queue and unmapped ones hidden from mapping."""
    s = F.lower("state")
    with_cat = tasks.withColumn(
        "_cat", F.when(s == "queued", "queue").when(s == "needs_mapping", "mapping")
    )
    hid = hidden.where(F.col("category").isin("queue", "mapping") & F.col("order_id").isNotNull()).select(
        F.col("category").alias("_cat"), "order_id"
    ).distinct()
    return with_cat.join(hid, ["_cat", "order_id"], "left_anti").drop("_cat")


def visible_task_counts(tasks: DataFrame, hidden: DataFrame) -> DataFrame:
    st = F.col("state")
    return visible_tasks(tasks, hidden).agg(
        F.count_if(st == "queued").alias("queue"),
        F.count_if(st == "needs_mapping").alias("needs_mapping"),
        F.count_if(st == "verification_required").alias("verification"),
        F.count_if(st == "purchased").alias("purchased"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st.startswith("processing")).alias("processing"),
    )


ROLLUP_COLS = ["total_tasks", "purchased_tasks", "failed_tasks", "unmapped_tasks", "verification_tasks"]


def task_rollup(tasks: DataFrame) -> DataFrame:
    """Per order_id: counts of all, purchased, failed, unmapped and verification tasks."""
    st = F.col("state")
    return tasks.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(st == "purchased").alias("purchased_tasks"),
        F.count_if(st == "failed").alias("failed_tasks"),
        F.count_if(st == "needs_mapping").alias("unmapped_tasks"),
        F.count_if(st == "verification_required").alias("verification_tasks"),
    )


def with_rollup(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Orders with their task counts; tasks are aggregated before the join."""
    joined = orders.join(task_rollup(tasks), "order_id", "left")
    return joined.select(
        *[c for c in orders.columns], *[_zero(F.col(c)).cast("bigint").alias(c) for c in ROLLUP_COLS]
    )


def order_task_rollup(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    return with_rollup(orders.select("order_id"), tasks)


def cleared_counts(hidden: DataFrame) -> DataFrame:
    c = F.col("category")
    return hidden.agg(
        F.count_if((c == "unfulfilled") & F.col("order_id").isNotNull()).alias("unfulfilled"),
        F.count_if((c == "mapping") & F.col("order_id").isNotNull()).alias("mapping"),
        F.count_if((c == "queue") & F.col("order_id").isNotNull()).alias("queue"),
        F.count_if((c == "processing") & F.col("task_id").isNotNull()).alias("processing"),
    )


# --------------------------------------------------------------------------- profit


def first_lines(lines: DataFrame, max_lines: int | None) -> DataFrame:
    """Each order's first ``max_lines`` lines by line_id (all when None).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so even an order with a huge number of lines ships only k of them.
    """
    if max_lines is None:
        return lines
    w = Window.partitionBy("order_id").orderBy("line_id")
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_lines).drop("_rn")


def order_costs(lines: DataFrame, products: DataFrame, max_lines: int | None = 4) -> DataFrame:
    """Per order with lines: cost of its first lines, and title and image of its first line."""
    prices = price_map(products).select("sku_norm", "buy_price")
    firsts = first_lines(lines, max_lines).withColumn("sku_norm", normalize_sku("sku")).join(prices, "sku_norm", "left")
    return firsts.groupBy("order_id").agg(
        _zero(F.sum(F.coalesce("buy_price", F.lit(0)) * F.coalesce("quantity", F.lit(1)))).cast(SUM_MONEY).alias("cost"),
        F.min_by(F.struct("title", "image_url"), "line_id").alias("_first"),
    )


def order_profit(orders: DataFrame, lines: DataFrame, products: DataFrame, max_lines: int | None = 4) -> DataFrame:
    """Estimated purchase cost and profit per order from the buy prices of its first lines."""
    costs = order_costs(lines, products, max_lines)
    j = orders.select("order_id", "current_total_price", "total_price", "created_day").join(costs, "order_id", "left")
    cost = _zero(F.col("cost")).cast(SUM_MONEY)
    return j.select(
        "order_id",
        cost.alias("cost"),
        F.when(cost != 0, (profit_base() - cost).cast(SUM_MONEY)).alias("profit"),
        F.col("_first.title").alias("title"),
        F.col("_first.image_url").alias("image_url"),
        "created_day",
        profit_base().alias("_base"),
    )


def order_profit_public(orders, lines, products, max_lines=4) -> DataFrame:
    return order_profit(orders, lines, products, max_lines).drop("created_day", "_base")


def profit_by_day(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    p = order_profit(orders, lines, products, 4)
    costed = F.col("cost") != 0
    return p.groupBy("created_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(costed).alias("costed_orders"),
        _zero(F.sum("cost")).cast(SUM_MONEY).alias("cost"),
        _zero(F.sum("profit")).cast(SUM_MONEY).alias("profit"),
        _zero(F.sum(F.when(costed, F.col("_base")))).cast(SUM_MONEY).alias("revenue_costed"),
    )


def latest_order(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The order with the highest id (first seen last), with its cost and profit."""
    top = orders.orderBy(F.col("order_id").desc()).limit(1)
    its_lines = lines.join(top.select("order_id"), "order_id", "left_semi")
    p = order_profit(top, its_lines, products, 4)
    return top.select("order_id", "order_number", "created_at").join(p.select("order_id", "cost", "profit", "title"), "order_id")


# --------------------------------------------------------------------------- lists


def _ranked_small(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Top ``n`` rows numbered 1..n (a distributed top-k; only n rows reach one task)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling raw titles by units; NULL and empty titles are two groups."""
    g = lines.groupBy("title").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast(SUM_MONEY).alias("revenue"),
        F.max("image_url").alias("image_url"),
    )
    g = g.withColumn("_label", F.coalesce(F.nullif(F.col("title"), F.lit("")), F.lit(UNTITLED))).withColumn(
        "_isnull", F.col("title").isNull()
    )
    order = [
        F.col("units").desc_nulls_last(),
        F.col("revenue").desc_nulls_last(),
        F.col("_label").asc(),
        F.col("_isnull").desc(),
    ]
    r = _ranked_small(g, order, n)
    return r.select("rank", F.col("_label").alias("title"), "units", "revenue", "image_url")


def recent_orders(orders: DataFrame, tasks: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` newest orders by creation time; task counts only for those orders."""
    order = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]
    top = _ranked_small(
        orders.select("order_id", "order_number", "customer_name", "created_at", "total_price", "fulfillment_status"),
        order,
        n,
    )
    its_tasks = tasks.join(top.select("order_id"), "order_id", "left_semi")
    return with_rollup(top, its_tasks).select(
        "rank", "order_id", "order_number", "customer_name", "created_at", "total_price", "fulfillment_status", *ROLLUP_COLS
    )


def search_orders(orders: DataFrame, search: str | None = "") -> DataFrame:
    """Orders whose number, customer name or tracking number contains the pattern.

    % and _ are wildcards, there is no escape character, and matching ignores
    case with Unicode folding. A blank pattern keeps every order.
    """
    term = (search or "").strip()
    if not term:
        return orders

    def fold(text):  # writes ß, ẞ and ss alike, and the lower case of İ like that letter itself
        # without the concat, Catalyst takes upper(lower(x)) for upper(x)
        return F.upper(F.concat(F.lower(text), F.lit("")))

    pattern = fold(F.lit("%" + term.replace("\\", "\\\\") + "%"))
    cond = (
        F.coalesce(F.like(fold("order_number"), pattern), F.lit(False))
        | F.coalesce(F.like(fold("customer_name"), pattern), F.lit(False))
        | F.coalesce(F.like(fold("tracking_number"), pattern), F.lit(False))
    )
    return orders.where(cond)


def filter_by_status(orders: DataFrame, tasks: DataFrame, hidden: DataFrame, status: str | None = "") -> DataFrame:
    """Orders matching a status word (see the module docs of the order list)."""
    word = (status or "").strip().upper()
    if not word:
        return orders
    if word == "UNFULFILLED":
        visible = orders.join(hidden_orders(hidden, "unfulfilled"), "order_id", "left_anti")
        return visible.where(~fulfilled())
    with_task = tasks.where(F.upper("state") == word).select("order_id").distinct()
    flagged = _flag(orders, with_task, "order_id", "_task_match")
    cond = (
        F.coalesce(F.col("fulfillment_status") == word, F.lit(False))
        | F.coalesce(F.col("financial_status") == word, F.lit(False))
        | F.col("_task_match")
    )
    return flagged.where(cond).drop("_task_match")


#: Pages that begin within so many rows are found by keeping the first rows of every task.
FIRST_ROWS = 10_000


def page_orders(
    orders: DataFrame,
    tasks: DataFrame,
    hidden: DataFrame,
    page: int = 1,
    per_page: int = 25,
    search: str | None = "",
    status: str | None = "",
) -> DataFrame:
    """One page of the filtered order list, newest first, with task totals and page count."""
    page = clamped(page, 1, 1, 1 << 31)
    per_page = clamped(per_page, 25, 1, 100)
    matched = filter_by_status(search_orders(orders, search), tasks, hidden, status).select(
        "order_id", "order_number", "created_at"
    )
    total = matched.agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()]
    before = (page - 1) * per_page
    if before < FIRST_ROWS:
        rows = matched.orderBy(*order).offset(before).limit(per_page)
        rows = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + before).cast("bigint"))
    else:  # numbered in sorted ranges, so that no task sorts all rows before the page
        rows = with_sequential_ids(matched, order, "position").where(F.col("position").between(before + 1, before + per_page))
    its_tasks = tasks.join(rows.select("order_id"), "order_id", "left_semi")
    out = with_rollup(rows, its_tasks).crossJoin(total)
    return out.select(
        "position", "order_id", "order_number", "created_at", *ROLLUP_COLS,
        F.col("total").cast("bigint").alias("total"),
        F.greatest(F.ceil(F.col("total") / F.lit(per_page)), F.lit(1)).cast("bigint").alias("pages"),
    )


def order_detail(orders: DataFrame, lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each stored order's lines with the state and supplier details of their task."""
    task_cols = ["task_id", "state", "supplier_url", "supplier_order_id", "error_message", "last_action", "quantity"]
    per_line = tasks.groupBy("line_id").agg(F.min_by(F.struct(*task_cols), "task_id").alias("t"))
    ls = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return ls.join(per_line, "line_id", "left").select(
        "order_id", "line_id", "line_key", "title", "sku", "quantity", "price",
        F.col("t.task_id").alias("task_id"),
        F.col("t.state").alias("task_state"),
        F.col("t.supplier_url").alias("supplier_url"),
        F.col("t.supplier_order_id").alias("supplier_order_id"),
        F.col("t.error_message").alias("error_message"),
        F.col("t.last_action").alias("last_action"),
        F.col("t.quantity").alias("task_quantity"),
    )


def orders_since(orders: DataFrame, after_id: int = 0) -> DataFrame:
    """Orders added after an id high-water mark, numbered by id ascending."""
    new = orders.where(F.col("order_id") > F.lit(int(after_id or 0))).select(
        "order_id", "order_key", "order_number", "customer_name", "current_total_price", "total_price",
        "currency", "item_count", "created_at", "financial_status", "fulfillment_status",
    )
    return with_sequential_ids(new, ["order_id"], "position").select("position", *new.columns)


def tasks_by_state(tasks: DataFrame, orders: DataFrame, lines: DataFrame, state: str) -> DataFrame:
    """Tasks in one of the five listed states with order and line context, newest update first."""
    if state not in TASK_LIST_STATES:
        raise ValueError(f"unknown task list state: {state!r}")
    t = tasks.where(F.col("state") == state).select("task_id", "order_id", "line_id", "state", "updated_at")
    j = t.join(orders.select("order_id", "order_number", "customer_name"), "order_id").join(
        lines.select("line_id", F.col("title").alias("product_name"), "sku"), "line_id", "left"
    )
    numbered = with_sequential_ids(j, [F.col("updated_at").desc_nulls_last(), F.col("task_id").desc()], "position")
    return numbered.select("position", "task_id", "order_number", "customer_name", "product_name", "sku", "state", "updated_at")


def latest_tasks(tasks: DataFrame, lines: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    j = tasks.select("task_id", "line_id", "order_id", "state").join(
        lines.select("line_id", "sku", "title"), "line_id"
    ).join(orders.select("order_id", "order_number"), "order_id")
    r = _ranked_small(j, [F.col("task_id").desc()], n)
    return r.select("rank", "task_id", "state", "sku", "title", "order_number")


def supplier_spend(tasks: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and buy cost of purchased tasks per catalog product (unmatched tasks in one NULL row)."""
    prices = price_map(products)
    t = tasks.where(F.col("state") == "purchased").select("line_id", "quantity")
    j = t.join(lines.select("line_id", normalize_sku("sku").alias("sku_norm")), "line_id", "left").join(
        prices, "sku_norm", "left"
    )
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchased_tasks"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("buy_price")).cast(SUM_MONEY).alias("spend"),
    )


# --------------------------------------------------------------------------- estimates


THETA_LG_ENTRIES = 14  # exact below 16,384 distinct values; about 0.8% relative error above
QUANTILE_ACCURACY = 10_000  # rank error at most 1 / accuracy


def distinct_customers_by_day(orders: DataFrame) -> DataFrame:
    """Distinct customer emails per order day, by a mergeable theta sketch."""
    email = F.regexp_replace(F.lower(F.col("customer_email")), r"^[\s\p{IsWhite_Space}]+|[\s\p{IsWhite_Space}]+$", "")
    e = F.when(F.length(email) > 0, email)
    return orders.groupBy("created_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(e, THETA_LG_ENTRIES)), F.lit(0)).cast("bigint").alias("customers"),
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    v = order_value().cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return orders.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "currency", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def task_wait_quantiles(tasks: DataFrame) -> DataFrame:
    t = tasks.where(F.col("state") == "purchased")
    wait = ((F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)).cast("double")
    q = F.percentile_approx(wait, [0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy(utc_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("tasks"), q.alias("_q")
    ).select("created_date", "tasks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
