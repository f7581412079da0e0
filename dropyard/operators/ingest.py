"""Order ingest: verify and quarantine webhooks, walk pull pages by their stop
rules, normalize both feeds to one canonical order version, and merge versions
into the order, line and task tables.

Arrival order is ``seq`` (one clock over all logs) then the node position in a
page. Orders and lines take their *last* version, tasks their *first*; every
merge is a keyed aggregation (``max_by`` / ``min_by`` over whole structs, so a
later NULL overwrites an earlier value), which Spark partially aggregates before
the shuffle, so a hot key never concentrates its raw versions in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.functions.columns import WHITE_SPACE, clamped, normalize_sku, utc_date
from dropyard.functions.crypto import hmac_sha256_base64
from dropyard.functions.ids import Ids, with_arrival_ids, with_sequential_ids
from dropyard.functions.variant import (
    Fields,
    parse_json,
    rows_where,
    v_array,
    v_decimal,
    v_field,
    v_integral,
    v_is_object,
    v_present,
    v_text,
    v_truthy,
    v_type,
)
from dropyard.operators.catalog import active_map, unknown_sku_error, NO_SKU_ERROR
from dropyard.schemas import ADDRESS, MONEY, PURCHASE_TASKS, SHOP_ORDERS

#: Shared secret of the demo store's webhooks.
DEFAULT_SECRET = b"whsec-demo-3f9c2a71e8b4"
DEFAULT_MAX_PAGES = 25
AMOUNT_FIELDS = ("total_price", "current_total_price", "subtotal_price", "current_subtotal_price")
ORDER_FIELDS = [f.name for f in SHOP_ORDERS.fields if f.name != "order_id"]
LINE_FIELDS = [
    "title", "variant_title", "sku", "quantity", "price", "source_product_id", "source_variant_id", "image_url", "vendor",
]


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")


def _f(v: Column, path: str) -> Column:
    return v_field(v, "$." + path)


def _dedupe(df: DataFrame) -> DataFrame:
    """Landed logs are at-least-once: rows sharing a seq are copies; keep one."""
    return df.dropDuplicates(["seq"])


# --------------------------------------------------------------------------- webhooks


def verify_signatures(webhooks: DataFrame, secret: bytes | None = DEFAULT_SECRET) -> DataFrame:
    """One row per distinct seq: whether the signature is the HMAC of the exact body bytes."""
    return _verified(_dedupe(webhooks), secret).select("seq", "received_at", "topic", "valid")


def _verified(webhooks: DataFrame, secret: bytes | None) -> DataFrame:
    if not secret:
        valid = F.lit(False)
    else:
        valid = F.coalesce(F.col("signature") == hmac_sha256_base64(F.col("body"), bytes(secret)), F.lit(False))
    return webhooks.withColumn("valid", valid)


ADDRESS_KEYS = [f.name for f in ADDRESS.fields]
CAMEL = {"first_name": "firstName", "last_name": "lastName", "province_code": "provinceCode", "country_code": "countryCodeV2"}

WEBHOOK_PATHS = {
    **{k: f"$.{k}" for k in (
        "id", "order_number", "name", "email", "currency", "source_name", "tags", "total_price", "current_total_price",
        "subtotal_price", "current_subtotal_price", "financial_status", "fulfillment_status", "created_at",
        "updated_at", "processed_at", "cancelled_at", "closed_at",
    )},
    "ship_title": "$.shipping_lines[0].title",
    **{f"a_{k}": f"$.shipping_address.{k}" for k in ADDRESS_KEYS},
    "a_firstName": "$.shipping_address.firstName",
    "a_lastName": "$.shipping_address.lastName",
    "address": "$.shipping_address",
    "fulfillments": "$.fulfillments",
    "line_items": "$.line_items",
}
WEBHOOK_CONTAINERS = {"address", "fulfillments", "line_items"}


def _webhook_checks(webhooks: DataFrame, secret: bytes | None) -> DataFrame:
    """Distinct messages with their parsed body, extracted fields and first failing check."""
    w = _verified(_dedupe(webhooks), secret)
    text = F.col("body").cast("string")
    w = w.withColumn("_v", F.when(F.is_valid_utf8(text), parse_json(text)))
    f = Fields(w, "_v", WEBHOOK_PATHS, WEBHOOK_CONTAINERS)
    is_obj = v_is_object(F.col("_v"))
    missing_id = ~f.present("id") | ((f.t("id") == "STRING") & (F.length(_strip(f.text("id"))) == 0))

    def bad_amount(name: str) -> Column:
        ok = f.is_number(name) | ((f.t(name) == "STRING") & F.trim(f.text(name)).try_cast("decimal(38,6)").isNotNull())
        return f.present(name) & ~ok

    any_bad_amount = bad_amount(AMOUNT_FIELDS[0])
    for name in AMOUNT_FIELDS[1:]:
        any_bad_amount = any_bad_amount | bad_amount(name)
    lines = F.coalesce(f.array("line_items"), F.array())

    def bad_q(e: Column) -> Column:
        q = v_field(e, "$.quantity")
        return F.coalesce(v_present(q) & v_integral(q).isNull(), F.lit(False))

    reason = (
        F.when(~F.col("valid"), "bad_signature")
        .when(~is_obj, "unparseable")
        .when(missing_id, "missing_id")
        .when(F.coalesce(any_bad_amount, F.lit(False)), "bad_amount")
        .when(F.exists(lines, bad_q), "bad_quantity")
    )
    return f.df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def webhook_rejects(webhooks: DataFrame, secret: bytes | None = DEFAULT_SECRET) -> DataFrame:
    """One row per distinct seq: accepted, or the first reason it fails."""
    return _webhook_checks(webhooks, secret).select("seq", "received_at", "accepted", "reason")


def _shipping_name(f: "Fields", prefix: str = "a_") -> Column:
    first = F.coalesce(f.truthy_text(f"{prefix}firstName"), f.truthy_text(f"{prefix}first_name"))
    last = F.coalesce(f.truthy_text(f"{prefix}lastName"), f.truthy_text(f"{prefix}last_name"))
    return _strip(F.concat_ws(" ", first, last))


def _address(f: "Fields", camel: bool) -> Column:
    fields = [f.text(f"a_{CAMEL.get(n, n) if camel else n}").alias(n) for n in ADDRESS_KEYS]
    return F.when(v_is_object(f.v("address")), F.struct(*fields))


def _tags(f: "Fields", n: str = "tags") -> Column:
    as_list = F.transform(F.coalesce(f.array(n), F.array()), lambda x: v_text(x))
    pieces = F.filter(F.transform(F.split(f.text(n), ","), lambda x: _strip(x)), lambda x: x != "")
    return (
        F.when(f.array(n).isNotNull(), as_list)
        .when((f.t(n) == "STRING") & f.truthy(n), pieces)
        .otherwise(F.array().cast("array<string>"))
    )


def _item_count(lines: Column, key: str = "quantity") -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(v_integral(v_field(e, "$." + key)), F.lit(0))
    ).cast("int")


def _created(f: "Fields", n: str, received: Column) -> tuple[Column, Column]:
    ts = f.ts(n)
    day = F.when(ts.isNotNull(), F.substring(f.text(n), 1, 10).try_cast("date"))
    return F.coalesce(ts, received), F.coalesce(day, utc_date(received))


def _first_truthy_decimal(f: "Fields", *names: str) -> Column:
    return F.coalesce(*[F.when(f.truthy(n), f.decimal(n)) for n in names], F.lit(0).cast(MONEY)).cast(MONEY)


def normalize_webhook_versions(
    webhooks: DataFrame | None, secret: bytes | None = DEFAULT_SECRET, checked: DataFrame | None = None
) -> DataFrame:
    """Accepted webhook messages as canonical order versions (all stored columns + lines).

    ``checked`` may carry the output of the quarantine checks when a job has
    computed them already, so the bodies are parsed once.
    """
    acc = rows_where(checked if checked is not None else _webhook_checks(webhooks, secret), F.col("accepted"))
    f = Fields.over(WEBHOOK_PATHS, WEBHOOK_CONTAINERS)
    fulf = F.coalesce(f.array("fulfillments"), F.array())
    last_f = F.try_element_at(fulf, F.lit(-1))
    lines = F.coalesce(f.array("line_items"), F.array())
    total = _first_truthy_decimal(f, "current_total_price", "total_price")
    subtotal = _first_truthy_decimal(f, "current_subtotal_price", "subtotal_price")
    created_at, created_day = _created(f, "created_at", F.col("received_at"))
    delivered = F.exists(
        fulf, lambda e: F.coalesce(F.lower(v_text(v_field(e, "$.shipment_status"))) == "delivered", F.lit(False))
    )
    return acc.select(
        "seq",
        F.lit(0).alias("position"),
        F.lit("webhook").alias("feed"),
        "received_at",
        f.id_text("id").alias("order_key"),
        F.coalesce(f.truthy_text("order_number"), f.truthy_text("name"), F.lit("")).alias("order_number"),
        _shipping_name(f).alias("customer_name"),
        f.text("email").alias("customer_email"),
        _address(f, camel=False).alias("shipping_address"),
        total.alias("total_price"),
        subtotal.alias("subtotal_price"),
        total.alias("current_total_price"),
        F.lit(0).cast(MONEY).alias("refunds_total"),
        F.coalesce(f.truthy_text("currency"), F.lit("USD")).alias("currency"),
        F.upper(F.coalesce(f.truthy_text("financial_status"), F.lit("UNKNOWN"))).alias("financial_status"),
        F.upper(F.coalesce(f.truthy_text("fulfillment_status"), F.lit("UNFULFILLED"))).alias("fulfillment_status"),
        F.when(delivered, F.lit("DELIVERED")).alias("delivery_status"),
        f.text("source_name").alias("source_name"),
        f.text("ship_title").alias("shipping_method"),
        v_text(v_field(last_f, "$.tracking_company")).alias("tracking_company"),
        v_text(v_field(last_f, "$.tracking_number")).alias("tracking_number"),
        v_text(v_field(last_f, "$.tracking_url")).alias("tracking_url"),
        _tags(f).alias("tags"),
        _item_count(lines).alias("item_count"),
        created_at.alias("created_at"),
        created_day.alias("created_day"),
        F.col("received_at").alias("updated_at"),
        f.ts("updated_at").alias("source_updated_at"),
        f.ts("processed_at").alias("processed_at"),
        f.ts("cancelled_at").alias("cancelled_at"),
        f.ts("closed_at").alias("closed_at"),
        F.col("received_at").alias("synced_at"),
        f.truthy("cancelled_at").alias("cancelled_flag"),
        lines.alias("lines"),
    )


# --------------------------------------------------------------------------- pull pages


def read_order_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Which landed pages each pull run takes, following its stopping rules."""
    return page_walk(pages, max_pages).select("seq", "run_id", "page_no", "taken", "run_failed", "node_count")


def page_walk(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Narrow per-page walk decisions: index in the run, taken, run failed, failing index.

    Only these small columns go through the per-run window; page bodies never
    travel with it. Within a run pages are walked by (page_no, seq); a page that
    is not an object or carries errors stops the run untaken (failed); otherwise
    the walk stops after a page without a next page or after ``max_pages``.
    """
    return walk_flags(page_flags(pages), max_pages)


def page_flags(pages: DataFrame) -> DataFrame:
    """Per landed page: whether it stops its run as bad, or as the last page, and its node count."""
    p = pages.withColumn("_v", parse_json("body"))
    errors = v_array(_f(F.col("_v"), "errors"))
    bad = ~v_is_object(F.col("_v")) | F.coalesce(F.array_size(errors) > 0, F.lit(False))
    has_next = F.coalesce(F.to_json(_f(F.col("_v"), "data.orders.pageInfo.hasNextPage")) == "true", F.lit(False))
    return p.select(
        "seq", "run_id", "page_no", "received_at",
        bad.alias("_bad"),
        (~bad & ~has_next).alias("_last"),
        F.array_size(v_array(_f(F.col("_v"), "data.orders.nodes"))).cast("int").alias("node_count"),
    )


def walk_flags(flags: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The stop rules over per-page flags (see ``page_walk``)."""
    cap = clamped(max_pages, DEFAULT_MAX_PAGES, 1, 50)
    idx = F.row_number().over(Window.partitionBy("run_id").orderBy("page_no", "seq"))
    flags = flags.withColumn("_idx", idx)
    run = Window.partitionBy("run_id")
    big = F.lit(1 << 30)
    first_bad = F.coalesce(F.min(F.when(F.col("_bad"), F.col("_idx"))).over(run), big)
    first_last = F.coalesce(F.min(F.when(F.col("_last"), F.col("_idx"))).over(run), big)
    stop = F.least(first_last, F.lit(cap))
    return flags.select(
        "seq", "run_id", "page_no", "received_at", "node_count", "_idx",
        ((F.col("_idx") < first_bad) & (F.col("_idx") <= stop)).alias("taken"),
        (first_bad <= stop).alias("run_failed"),
        F.when(first_bad <= stop, first_bad).alias("_fail_idx"),
    )


def _walked_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Pages with their parsed body (``_v``) and walk decisions, joined on seq."""
    walk = page_walk(pages, max_pages).drop("run_id", "page_no", "received_at")
    return pages.withColumn("_v", parse_json("body")).join(walk, "seq")


PAGED_PATHS = {
    **{k: f"$.{k}" for k in (
        "legacyResourceId", "id", "name", "email", "sourceName", "tags", "createdAt", "updatedAt", "processedAt",
        "cancelledAt", "closedAt", "displayFinancialStatus", "displayFulfillmentStatus",
    )},
    "display_name": "$.customer.displayName",
    "ship_title": "$.shippingLine.title",
    "total": "$.currentTotalPriceSet.shopMoney.amount",
    "currency": "$.currentTotalPriceSet.shopMoney.currencyCode",
    "subtotal": "$.currentSubtotalPriceSet.shopMoney.amount",
    "refunded": "$.totalRefundedSet.shopMoney.amount",
    **{f"a_{CAMEL.get(k, k)}": f"$.shippingAddress.{CAMEL.get(k, k)}" for k in ADDRESS_KEYS},
    "a_first_name": "$.shippingAddress.first_name",
    "a_last_name": "$.shippingAddress.last_name",
    "address": "$.shippingAddress",
    "fulfillments": "$.fulfillments",
    "line_items": "$.lineItems.nodes",
}
PAGED_CONTAINERS = {"address", "fulfillments", "line_items"}


def _money(f: "Fields", n: str) -> Column:
    return F.coalesce(F.when(f.truthy(n), f.decimal(n)), F.lit(0).cast(MONEY)).cast(MONEY)


def normalize_paged_versions(
    pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, skip_seqs: DataFrame | None = None
) -> DataFrame:
    """Order nodes of taken pages as canonical order versions (all stored columns + lines).

    ``pages`` are all pages landed so far (the walk needs a run's earlier pages);
    ``skip_seqs`` holds the seqs of pages whose nodes were applied already.
    """
    taken = _walked_pages(pages, max_pages).where("taken")
    if skip_seqs is not None:
        taken = taken.join(skip_seqs.select("seq"), "seq", "left_anti")
    return page_node_versions(taken)


def page_node_versions(pages_with_body: DataFrame) -> DataFrame:
    """Canonical order versions of every node of the given pages (``_v`` holds the parsed body)."""
    nodes = pages_with_body.select(
        "seq", "received_at", F.posexplode(F.coalesce(v_array(_f(F.col("_v"), "data.orders.nodes")), F.array())).alias("position", "_n")
    )
    f = Fields(nodes, "_n", PAGED_PATHS, PAGED_CONTAINERS)
    fulf = F.coalesce(f.array("fulfillments"), F.array())
    last_f = F.try_element_at(fulf, F.lit(-1))
    info = F.try_element_at(F.coalesce(v_array(v_field(last_f, "$.trackingInfo")), F.array()), F.lit(1))
    lines = F.coalesce(f.array("line_items"), F.array())
    created_at, created_day = _created(f, "createdAt", F.col("received_at"))
    total = _money(f, "total")
    return f.df.select(
        "seq",
        F.col("position").cast("int").alias("position"),
        F.lit("pull").alias("feed"),
        "received_at",
        F.coalesce(f.truthy_text("legacyResourceId"), f.id_text("id")).alias("order_key"),
        F.regexp_replace(F.coalesce(f.truthy_text("name"), F.lit("")), "^#+", "").alias("order_number"),
        F.coalesce(f.truthy_text("display_name"), _shipping_name(f)).alias("customer_name"),
        f.text("email").alias("customer_email"),
        _address(f, camel=True).alias("shipping_address"),
        total.alias("total_price"),
        _money(f, "subtotal").alias("subtotal_price"),
        total.alias("current_total_price"),
        _money(f, "refunded").alias("refunds_total"),
        F.coalesce(f.truthy_text("currency"), F.lit("USD")).alias("currency"),
        F.coalesce(f.truthy_text("displayFinancialStatus"), F.lit("UNKNOWN")).alias("financial_status"),
        F.coalesce(f.truthy_text("displayFulfillmentStatus"), F.lit("UNFULFILLED")).alias("fulfillment_status"),
        F.lit(None).cast("string").alias("delivery_status"),
        f.text("sourceName").alias("source_name"),
        f.text("ship_title").alias("shipping_method"),
        v_text(v_field(info, "$.company")).alias("tracking_company"),
        v_text(v_field(info, "$.number")).alias("tracking_number"),
        v_text(v_field(info, "$.url")).alias("tracking_url"),
        _tags(f).alias("tags"),
        _item_count(lines).alias("item_count"),
        created_at.alias("created_at"),
        created_day.alias("created_day"),
        F.col("received_at").alias("updated_at"),
        f.ts("updatedAt").alias("source_updated_at"),
        f.ts("processedAt").alias("processed_at"),
        f.ts("cancelledAt").alias("cancelled_at"),
        f.ts("closedAt").alias("closed_at"),
        F.col("received_at").alias("synced_at"),
        f.truthy("cancelledAt").alias("cancelled_flag"),
        lines.alias("lines"),
    )


# --------------------------------------------------------------------------- versions


def order_versions(
    webhooks: DataFrame | None,
    pages: DataFrame | None,
    secret: bytes | None = DEFAULT_SECRET,
    max_pages: int = DEFAULT_MAX_PAGES,
    skip_page_seqs: DataFrame | None = None,
) -> DataFrame:
    """The accepted order versions of both feeds, as one log (keys must be non-empty)."""
    parts = []
    if webhooks is not None:
        parts.append(normalize_webhook_versions(webhooks, secret))
    if pages is not None:
        parts.append(normalize_paged_versions(pages, max_pages, skip_page_seqs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_keys(out)


def with_keys(versions: DataFrame) -> DataFrame:
    """Versions whose order key is non-empty (an order without an id is rejected)."""
    return rows_where(versions, F.col("order_key") != "")


def union_order_feeds(versions: DataFrame) -> DataFrame:
    """The version log with each order key's versions numbered 1.. in arrival order.

    The rank is a global position (range-partitioned, so a hot key is split over
    many tasks) minus the position of the key's first version.
    """
    numbered = with_sequential_ids(versions.select("seq", "position", "feed", "order_key", "received_at"),
                                   ["order_key", "seq", "position"], "_g")
    first = numbered.groupBy("order_key").agg(F.min("_g").alias("_g0"))
    return numbered.join(first, "order_key").select(
        "seq", "position", "feed", "order_key", "received_at", (F.col("_g") - F.col("_g0") + 1).cast("int").alias("version_rank")
    )


def _arrival() -> Column:
    return F.struct("seq", "position")


def upsert_orders(stored: DataFrame, versions: DataFrame, ids: Ids = Ids()) -> DataFrame:
    """Merge order versions into the stored orders; the last arrival replaces every field.

    Returns the full merged table plus ``versions`` (count in the batch) and
    ``created`` (key not stored before). New keys get ids above every stored id,
    in order of first arrival.
    """
    last = versions.groupBy("order_key").agg(
        F.max_by(F.struct(*[c for c in ORDER_FIELDS if c != "order_key"]), _arrival()).alias("_r"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min(_arrival()).alias("_first"),
    )
    keyed = last.join(stored.select("order_key", "order_id"), "order_key", "left")
    new = with_arrival_ids(
        keyed.where(F.col("order_id").isNull()).drop("order_id"), ["order_key"], "order_id", stored, versions, ids=ids
    )
    changed = keyed.where(F.col("order_id").isNotNull()).withColumn("created", F.lit(False)).unionByName(
        new.withColumn("created", F.lit(True))
    )
    changed = changed.select(
        "order_id", "order_key", *[F.col(f"_r.{c}").alias(c) for c in ORDER_FIELDS if c != "order_key"], "versions", "created"
    )
    untouched = stored.join(last.select("order_key"), "order_key", "left_anti").select(
        *SHOP_ORDERS.fieldNames(), F.lit(0).alias("versions"), F.lit(False).alias("created")
    )
    return untouched.unionByName(changed.select(*SHOP_ORDERS.fieldNames(), "versions", "created"))


# --------------------------------------------------------------------------- lines


LINE_PATHS = {
    "legacyResourceId": "$.legacyResourceId",
    "id": "$.id",
    "title": "$.title",
    "variant_title": "$.variant_title",
    "variantTitle": "$.variantTitle",
    "sku": "$.sku",
    "quantity": "$.quantity",
    "price": "$.price",
    "unit_price": "$.originalUnitPriceSet.shopMoney.amount",
    "product_id": "$.product.id",
    "variant_id": "$.variant.id",
    "image_url": "$.image.url",
    "vendor": "$.product.vendor",
}


def explode_line_items(versions: DataFrame) -> DataFrame:
    """One row per line element of every version, with its typed fields."""
    ex = versions.select(
        "seq", "position", "order_key", "received_at", F.posexplode("lines").alias("line_position", "_e")
    )
    f = Fields(ex, "_e", LINE_PATHS)
    price = F.coalesce(f.decimal("price"), f.decimal("unit_price"), F.lit(0).cast(MONEY)).cast(MONEY)
    return f.df.select(
        "seq",
        "position",
        F.col("line_position").cast("int").alias("line_position"),
        "order_key",
        "received_at",
        F.coalesce(
            f.truthy_text("legacyResourceId"),
            F.when(f.truthy("id"), f.id_text("id")),
            F.col("line_position").cast("string"),
        ).alias("line_key"),
        f.text("title").alias("title"),
        F.coalesce(f.truthy_text("variant_title"), f.text("variantTitle")).alias("variant_title"),
        f.text("sku").alias("sku"),
        F.coalesce(F.nullif(f.integral("quantity"), F.lit(0)), F.lit(1)).cast("int").alias("quantity"),
        price.alias("price"),
        F.coalesce(f.truthy_text("product_id"), F.lit("")).alias("source_product_id"),
        F.coalesce(f.truthy_text("variant_id"), F.lit("")).alias("source_variant_id"),
        f.text("image_url").alias("image_url"),
        f.text("vendor").alias("vendor"),
    )


def _line_arrival() -> Column:
    return F.struct("seq", "position", "line_position")


def _with_line_ids(new: DataFrame, key: list[str], id_col: str, stored: DataFrame, batch_lines: DataFrame, ids: Ids) -> DataFrame:
    most = batch_lines.agg(F.max("line_position")).first()[0] or 0
    return with_arrival_ids(new, key, id_col, stored, batch_lines, F.col("_first.line_position"), most + 1, ids)


def upsert_line_items(stored_lines: DataFrame, merged_orders: DataFrame, batch_lines: DataFrame, ids: Ids = Ids()) -> DataFrame:
    """Merge batch lines by (order_key, line_key); the last arrival wins, dropped lines stay.

    Returns the full merged line table plus ``order_key``.
    """
    key = ["order_key", "line_key"]
    keys = merged_orders.select("order_id", "order_key")
    stored = stored_lines.drop("order_key").join(keys, "order_id", "left")
    last = batch_lines.groupBy(*key).agg(
        F.max_by(F.struct(*LINE_FIELDS), _line_arrival()).alias("_r"),
        F.min(_line_arrival()).alias("_first"),
    )
    j = last.join(stored.select(*key, "line_id"), key, "left").join(keys, "order_key", "left")
    new = _with_line_ids(j.where(F.col("line_id").isNull()).drop("line_id"), key, "line_id", stored_lines, batch_lines, ids)
    changed = j.where(F.col("line_id").isNotNull()).unionByName(new)
    cols = ["line_id", "order_id", "line_key", *LINE_FIELDS]
    changed = changed.select("order_key", "line_id", "order_id", "line_key", *[F.col(f"_r.{c}").alias(c) for c in LINE_FIELDS])
    untouched = stored.join(last.select(*key), key, "left_anti")
    return untouched.select("order_key", *cols).unionByName(changed.select("order_key", *cols))


# --------------------------------------------------------------------------- tasks


def create_tasks(
    stored_tasks: DataFrame,
    merged_lines: DataFrame,
    products: DataFrame,
    batch_lines: DataFrame,
    create: bool = True,
    ids: Ids = Ids(),
) -> DataFrame:
    """New purchase tasks for lines first seen in the batch (existing tasks never change).

    A task is routed at creation: queued with the supplier URL of the active
    product, or needs_mapping with the reason. Its supplier item id is the
    normalized SKU and its quantity that of the line's first arrival.
    """
    if not create:
        return stored_tasks.limit(0).select(*PURCHASE_TASKS.fieldNames())
    firsts = batch_lines.groupBy("order_key", "line_key").agg(
        F.min_by(F.struct("sku", "quantity", "received_at"), _line_arrival()).alias("_r"),
        F.min(_line_arrival()).alias("_first"),
    ).withColumn("task_key", F.concat_ws(":", "order_key", "line_key"))
    fresh = firsts.join(stored_tasks.select("task_key"), "task_key", "left_anti")
    fresh = fresh.join(merged_lines.select("order_key", "line_key", "line_id", "order_id"), ["order_key", "line_key"], "left")
    m = active_map(products).select("sku_norm", F.col("supplier_url").alias("_url"), F.lit(True).alias("_hit"))
    routed = fresh.withColumn("sku_norm", normalize_sku("_r.sku")).join(m, "sku_norm", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    rows = routed.select(
        "task_key", "order_id", "line_id", "_first",
        F.nullif(F.col("sku_norm"), F.lit("")).alias("supplier_item_id"),
        F.when(hit, F.col("_url")).alias("supplier_url"),
        F.col("_r.quantity").alias("quantity"),
        F.when(hit, "queued").otherwise("needs_mapping").alias("state"),
        F.lit(None).cast("string").alias("supplier_order_id"),
        F.when(hit, F.lit(None).cast("string"))
        .when(F.col("sku_norm") == "", F.lit(NO_SKU_ERROR))
        .otherwise(unknown_sku_error(F.col("sku_norm")))
        .alias("error_message"),
        F.lit(None).cast("string").alias("last_action"),
        F.col("_r.received_at").alias("created_at"),
        F.col("_r.received_at").alias("updated_at"),
    )
    rows = _with_line_ids(rows, ["task_key"], "task_id", stored_tasks, batch_lines, ids)
    return rows.select(*PURCHASE_TASKS.fieldNames())
