"""Catalog operators: parse and clean catalog loads, merge them into products,
route lines to products by normalized SKU, and repair unmapped tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropyard.functions.columns import WHITE_SPACE, as_timestamp, normalize_sku, DEFAULT_AS_OF
from dropyard.functions.ids import with_sequential_ids
from dropyard.functions.variant import (
    Fields,
    parse_json,
    v_array,
    v_decimal,
    v_field,
    v_is_object,
    v_present,
    v_text,
    v_truthy,
    v_type,
)
from dropyard.schemas import MONEY

NO_SKU_ERROR = "No SKU provided"
REPAIRED_ACTION = "Catalog mapping repaired"


def _strip(c: Column) -> Column:
    """Python-style strip(): remove leading and trailing white space."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")


def unknown_sku_error(sku_norm: Column) -> Column:
    return F.concat(F.lit("SKU "), sku_norm, F.lit(" not in products.json catalog"))


# --------------------------------------------------------------------------- matching


def active_map(products: DataFrame) -> DataFrame:
    """One row per non-empty normalized SKU: the active product with the highest id."""
    return (
        products.where(F.col("is_active"))
        .select(normalize_sku("sku").alias("sku_norm"), "product_id", "supplier_url", "supplier_item_id")
        .where(F.col("sku_norm") != "")
        .groupBy("sku_norm")
        .agg(F.max_by(F.struct("product_id", "supplier_url", "supplier_item_id"), "product_id").alias("p"))
        .select("sku_norm", "p.product_id", "p.supplier_url", "p.supplier_item_id")
    )


def price_map(products: DataFrame) -> DataFrame:
    """One row per non-empty normalized SKU: the product with the highest id, active or not."""
    return (
        products.select(normalize_sku("sku").alias("sku_norm"), "product_id", "buy_price")
        .where(F.col("sku_norm") != "")
        .groupBy("sku_norm")
        .agg(F.max_by(F.struct("product_id", "buy_price"), "product_id").alias("p"))
        .select("sku_norm", "p.product_id", "p.buy_price")
    )


def route_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Route each line to the active catalog: the state, supplier and reason a new task gets."""
    m = active_map(products).select(
        "sku_norm", F.col("product_id").alias("_pid"), F.col("supplier_url").alias("_url")
    )
    routed = lines.select("line_id", normalize_sku("sku").alias("sku_norm")).join(m, "sku_norm", "left")
    hit = F.col("_pid").isNotNull()
    return routed.select(
        "line_id",
        "sku_norm",
        F.when(hit, "queued").otherwise("needs_mapping").alias("state"),
        F.col("_pid").alias("product_id"),
        F.nullif(F.col("sku_norm"), F.lit("")).alias("supplier_item_id"),
        F.col("_url").alias("supplier_url"),
        F.when(hit, F.lit(None).cast("string"))
        .when(F.col("sku_norm") == "", F.lit(NO_SKU_ERROR))
        .otherwise(unknown_sku_error(F.col("sku_norm")))
        .alias("error_message"),
    )


def list_catalog(products: DataFrame) -> DataFrame:
    """Every product, active or not, numbered by name (missing names first) then id.

    The numbering is a sort; Spark range-partitions it, and the position is the
    rank in that order, computed by ``with_sequential_ids`` without one task
    holding the whole table.
    """
    ordered = products.select("product_id", "sku", "product_name", "is_active", "buy_price", "sell_price")
    numbered = with_sequential_ids(
        ordered, [F.col("product_name").asc_nulls_first(), F.col("product_id").asc()], "position"
    )
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "product_id", "sku", "product_name", "is_active", "buy_price", "sell_price",
    )


def sku_spellings(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Normalized SKUs written in two or more raw spellings across lines and products."""
    raw = lines.select(F.col("sku").alias("raw"), F.lit(1).alias("is_line"), F.lit(0).alias("is_product")).unionByName(
        products.select(F.col("sku").alias("raw"), F.lit(0).alias("is_line"), F.lit(1).alias("is_product"))
    )
    per_spelling = (
        raw.where(F.col("raw").isNotNull())
        .withColumn("sku_norm", normalize_sku("raw"))
        .where(F.col("sku_norm") != "")
        .groupBy("sku_norm", "raw")
        .agg(F.sum("is_line").alias("lines"), F.sum("is_product").alias("products"))
    )
    return (
        per_spelling.groupBy("sku_norm")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.sum("lines").cast("bigint").alias("line_count"),
            F.sum("products").cast("bigint").alias("product_count"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def repair_mappings(tasks: DataFrame, lines: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tasks in state exactly needs_mapping whose line's SKU now hits the active catalog.

    Returns the repaired rows (the changed columns); other tasks are untouched.
    """
    m = active_map(products)
    cand = tasks.where(F.col("state") == "needs_mapping").select("task_id", "line_id")
    line_sku = lines.select("line_id", normalize_sku("sku").alias("sku_norm"))
    return (
        cand.join(line_sku, "line_id")
        .join(m, "sku_norm")
        .select(
            "task_id",
            F.lit("queued").alias("state"),
            "supplier_item_id",
            "supplier_url",
            F.lit(None).cast("string").alias("error_message"),
            F.lit(REPAIRED_ACTION).alias("last_action"),
            as_timestamp(as_of).alias("updated_at"),
        )
    )


def apply_task_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Overlay changed columns (keyed by task_id) onto the full task table."""
    changed_cols = [c for c in changes.columns if c != "task_id"]
    ch = changes.select("task_id", *[F.col(c).alias(f"_new_{c}") for c in changed_cols]).withColumn("_hit", F.lit(True))
    joined = tasks.join(ch, "task_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[
            (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in changed_cols else F.col(c)).alias(c)
            for c in tasks.columns
        ]
    )


# --------------------------------------------------------------------------- catalog loads


#: A JSON string, other text up to the next one, or a quote that opens no string.
PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]+|"'
NUMBER = r"(?<![0-9.eE+-])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![0-9.eE+-])"
#: Begins a text that stands for a number.
MARK = "\\u0001"


def _numbers_as_text(body: Column) -> Column:
    """JSON with every number as a marked text, since parsing would write 12.50 as 12.5 and 1e3 as 1000.0."""
    marked = F.transform(
        F.regexp_extract_all(body, F.lit(PIECES), 0),
        lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, NUMBER, '"' + MARK.replace("\\", "\\\\") + '$1"')),
    )
    return F.array_join(marked, "")


def _catalog_array(loads: DataFrame) -> DataFrame:
    """Per load: the parsed element array (or NULL) and an error code."""
    v = parse_json(_numbers_as_text(F.col("body")))
    parsed = loads.withColumn("_v", v)
    arr = F.coalesce(v_array(F.col("_v")), v_array(v_field(F.col("_v"), "$.products")))
    return parsed.withColumn("_arr", arr).withColumn(
        "error",
        F.when(F.col("body").isNull(), "missing").when(F.col("_arr").isNull(), "unparseable"),
    )


CATALOG_FIELDS = ("sku", "asin", "amazon_url", "product_name", "buy_price", "sell_price", "category", "is_active",
                  "stock_status", "notes")


def read_catalog(loads: DataFrame) -> DataFrame:
    """One row per JSON-object element of each load's product list, with typed fields."""
    exploded = _catalog_array(loads).where(F.col("_arr").isNotNull()).select(
        "load_id", F.posexplode("_arr").alias("position", "_e")
    )
    f = Fields(exploded.where(v_is_object(F.col("_e"))), "_e", {k: f"$.{k}" for k in CATALOG_FIELDS})

    def number(n: str) -> Column:
        return F.when(f.text(n).startswith("\x01"), F.substring(f.text(n), 2, 1000))

    def text(n: str) -> Column:
        return F.coalesce(number(n), f.text(n))

    def decimal(n: str) -> Column:
        return F.coalesce(number(n).try_cast(MONEY), f.decimal(n))

    def truthy(n: str) -> Column:
        return F.when(number(n).isNotNull(), number(n).try_cast("double") != 0).otherwise(f.truthy(n))

    return f.df.select(
        "load_id",
        F.col("position").cast("int").alias("position"),
        *[text(n).alias(n) for n in ("sku", "asin", "amazon_url", "product_name")],
        decimal("buy_price").alias("buy_price"),
        decimal("sell_price").alias("sell_price"),
        text("category").alias("category"),
        F.when(f.v("is_active").isNull(), F.lit(True)).otherwise(truthy("is_active")).alias("is_active"),
        text("stock_status").alias("stock_status"),
        f.v("stock_status").isNull().alias("stock_status_absent"),
        text("notes").alias("notes"),
        f.v("notes").isNull().alias("notes_absent"),
        # raw truthiness of the identifying fields, needed by api-mode validation
        truthy("sku").alias("_sku_truthy"),
        truthy("asin").alias("_asin_truthy"),
        truthy("amazon_url").alias("_url_truthy"),
    )


def read_catalog_public(loads: DataFrame) -> DataFrame:
    return read_catalog(loads).drop("_sku_truthy", "_asin_truthy", "_url_truthy")


def catalog_load_errors(loads: DataFrame) -> DataFrame:
    """One row per load with a missing or unparseable body."""
    return _catalog_array(loads).where(F.col("error").isNotNull()).select("load_id", "mode", "error")


def _clean_with_flags(loads: DataFrame) -> DataFrame:
    parsed = read_catalog(loads).join(loads.select("load_id", "mode", "received_at"), "load_id")
    sku = normalize_sku("sku")
    file_mode = F.col("mode") == "file"
    file_item = F.when(F.col("_asin_truthy"), _strip(F.col("asin"))).otherwise(sku)
    file_url = F.coalesce(F.when(F.col("_url_truthy"), _strip(F.col("amazon_url"))), F.lit(""))
    item = F.when(file_mode, file_item).otherwise(F.col("asin"))
    url = F.when(file_mode, file_url).otherwise(F.col("amazon_url"))
    keep = F.when(file_mode, (sku != "") & (file_item != "") & (file_url != "")).otherwise(
        F.col("_sku_truthy") & F.col("_asin_truthy") & F.col("_url_truthy")
    )
    return parsed.select(
        "load_id",
        "position",
        "received_at",
        "mode",
        sku.alias("sku"),
        item.alias("supplier_item_id"),
        url.alias("supplier_url"),
        "product_name",
        "buy_price",
        "sell_price",
        "category",
        "is_active",
        F.when(F.col("stock_status_absent"), F.lit("in_stock")).otherwise(F.col("stock_status")).alias("stock_status"),
        F.when(F.col("notes_absent"), F.lit("")).otherwise(F.col("notes")).alias("notes"),
        F.coalesce(keep, F.lit(False)).alias("_keep"),
    )


CLEAN_COLUMNS = [
    "load_id", "position", "sku", "supplier_item_id", "supplier_url", "product_name",
    "buy_price", "sell_price", "category", "is_active", "stock_status", "notes",
]


def clean_catalog(loads: DataFrame) -> DataFrame:
    """Kept catalog rows after mode-specific validation and defaults."""
    return _clean_with_flags(loads).where("_keep").select(*CLEAN_COLUMNS)


def clean_catalog_counts(loads: DataFrame) -> DataFrame:
    """Per load: imported (kept) and skipped (object elements dropped)."""
    return _clean_with_flags(loads).groupBy("load_id").agg(
        F.count_if(F.col("_keep")).alias("imported"), F.count_if(~F.col("_keep")).alias("skipped")
    )


def import_report(loads: DataFrame) -> DataFrame:
    """One row per load: error, element count, imported and skipped rows."""
    arr = _catalog_array(loads).select("load_id", "mode", "error", F.coalesce(F.array_size("_arr"), F.lit(0)).alias("elements"))
    counts = clean_catalog_counts(loads)
    return arr.join(counts, "load_id", "left").select(
        "load_id",
        "mode",
        "error",
        F.col("elements").cast("int").alias("elements"),
        F.coalesce("imported", F.lit(0)).cast("int").alias("imported"),
        F.coalesce("skipped", F.lit(0)).cast("int").alias("skipped"),
    )


PRODUCT_FIELDS = [
    "supplier_item_id", "supplier_url", "product_name", "buy_price", "sell_price",
    "category", "is_active", "stock_status", "notes",
]


def upsert_catalog(products: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge every cleaned row into products: the last row per SKU wins, nothing is deleted.

    Loads apply by (received_at, load_id), rows within a load by position. A
    stored product whose sku text equals the normalized SKU keeps its id; a new
    SKU gets a new id above every stored one.
    """
    clean = _clean_with_flags(loads).where("_keep")
    last = (
        clean.groupBy("sku")
        .agg(F.max_by(F.struct(*PRODUCT_FIELDS), F.struct("received_at", "load_id", "position")).alias("r"))
        .select("sku", *[F.col(f"r.{c}").alias(c) for c in PRODUCT_FIELDS])
    )
    stored = products.select("product_id", "sku", *PRODUCT_FIELDS)
    matched = last.join(stored.select("sku", "product_id"), "sku", "left")
    kept_old = stored.join(last.select("sku"), "sku", "left_anti")
    max_id = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("_base"))
    new = matched.where(F.col("product_id").isNull()).drop("product_id").crossJoin(max_id)
    new = with_sequential_ids(new, ["sku"], "product_id", F.col("_base")).drop("_base")
    cols = ["product_id", "sku", *PRODUCT_FIELDS]
    return (
        kept_old.select(*cols)
        .unionByName(matched.where(F.col("product_id").isNotNull()).select(*cols))
        .unionByName(new.select(*cols))
    )


def catalog_counts(products: DataFrame, loads: DataFrame) -> DataFrame:
    """Products in the table, active products, and distinct active SKUs in the latest file."""
    ok_files = _catalog_array(loads).where((F.col("mode") == "file") & F.col("error").isNull())
    latest = ok_files.groupBy().agg(F.max(F.struct("received_at", "load_id")).alias("m")).select(F.col("m.load_id").alias("load_id"))
    skus = (
        clean_catalog(loads)
        .where(F.col("is_active") & (F.col("sku") != ""))
        .join(latest, "load_id")
        .agg(F.count_distinct("sku").alias("file_skus"))
    )
    table = products.agg(
        F.count(F.lit(1)).alias("total_products"), F.count_if(F.col("is_active")).alias("active_products")
    )
    return table.crossJoin(skus).select(
        F.col("total_products").cast("bigint"), F.col("active_products").cast("bigint"), F.col("file_skus").cast("bigint")
    )


def latest_buy_prices(loads: DataFrame) -> DataFrame:
    """Per normalized SKU, the buy price in the last cleaned catalog row that has one."""
    return (
        _clean_with_flags(loads)
        .where("_keep and buy_price is not null")
        .groupBy(normalize_sku("sku").alias("sku_norm"))
        .agg(F.max_by("buy_price", F.struct("received_at", "load_id", "position")).alias("buy_price"))
        .where("sku_norm <> ''")
    )


def catalog_price_history(loads: DataFrame) -> DataFrame:
    """Per SKU, every cleaned catalog row that changed its buy or sell price, in load order.

    A SKU has at most one row per load position, so the per-SKU window is bounded
    by the number of loads, not by the size of the catalog.
    """
    rows = _clean_with_flags(loads).where("_keep").select("sku", "load_id", "position", "received_at", "buy_price", "sell_price")
    w = Window.partitionBy("sku").orderBy("received_at", "load_id", "position")
    prev_buy = F.lag("buy_price").over(w)
    prev_sell = F.lag("sell_price").over(w)
    first = F.row_number().over(w) == 1
    h = rows.select("*", prev_buy.alias("previous_buy_price"), prev_sell.alias("previous_sell_price"), first.alias("_first"))
    changed = F.col("_first") | ~F.col("buy_price").eqNullSafe(F.col("previous_buy_price")) | ~F.col(
        "sell_price"
    ).eqNullSafe(F.col("previous_sell_price"))
    return h.where(changed).select(
        "sku", "load_id", "position", "received_at", "buy_price", "sell_price", "previous_buy_price", "previous_sell_price"
    )
