"""A fast first look at which rows have one of many ids.

The ids' hashes set bits in a table of at most 2**21 rows (32 MB), small enough to
broadcast whatever the number of ids. A row whose bit is unset surely has none
of the ids; only the others need an exact join, so wide rows are not shuffled
for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropyard.llm.staging import staged

BITS = 1 << 27


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def mark_possible(rows: DataFrame, ids: DataFrame, column: str, mark: str = "_possible") -> DataFrame:
    """Add ``mark``: false where ``column`` is surely not among those of ``ids`` (same name and type)."""
    bit = _bit(column)
    position = (bit % 64).cast("int")
    table = ids.groupBy(F.shiftright(bit, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position)).alias("_bits")
    )
    return (
        rows.join(F.broadcast(table), F.shiftright(bit, 6) == F.col("_word"), "left")
        .withColumn(mark, F.coalesce(F.getbit("_bits", position) == 1, F.lit(False)))
        .drop("_word", "_bits")
    )


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among those of ``ids``."""
    possible = mark_possible(rows, ids, column).where("_possible").drop("_possible")
    return possible.join(ids.select(column).distinct(), column, "left_semi")


def with_flags(rows: DataFrame, flags: DataFrame, column: str, flag: str) -> DataFrame:
    """Rows joined by ``column`` with ``flags``, whose ``flag`` is mostly 0 or 1; wide rows stay where they are.

    Two tables of bits tell the flag of a row whose bit belongs to its id alone. Only where ids share
    a bit, or an id has several flags or another value, are the rows joined one by one.
    """
    flags = flags.select(column, flag).where(F.col(column).isNotNull())
    rows = rows.where(F.col(column).isNotNull())
    ids = flags.select(column, flag, F.lit(1).alias("_n")).union(rows.select(column, F.lit(None), F.lit(0)))
    owners = ids.groupBy(_bit(column).alias("_bit")).agg(
        F.sum("_n").alias("_n"), F.max(flag).alias("_flag"), (F.min(column) == F.max(column)).alias("_alone")
    )
    sure = (F.col("_n") == 1) & F.col("_alone") & F.coalesce(F.col("_flag").isin(0, 1), F.lit(False))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_bit") % 64).cast("int"))
    table = staged(
        owners.where("_n > 0").groupBy(F.shiftright("_bit", 6).alias("_word")).agg(
            F.bit_or(F.when(sure, mark).otherwise(0)).alias("_sure"),
            F.bit_or(F.when(sure, F.lit(0)).otherwise(mark)).alias("_unsure"),
            F.bit_or(F.when(sure & (F.col("_flag") == 1), mark).otherwise(0)).alias("_ones"),
        ),
        "flags",
    )
    position = (_bit(column) % 64).cast("int")
    marked = rows.join(F.broadcast(table), F.shiftright(_bit(column), 6) == F.col("_word"))
    value = F.getbit("_ones", position).cast(flags.schema[flag].dataType).alias(flag)
    told = marked.where(F.getbit("_sure", position) == 1).select(*rows.columns, value)
    unsure = marked.where(F.getbit("_unsure", position) == 1).select(*rows.columns)
    return told.unionByName(unsure.join(flags, column))


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null or not among those of ``ids``."""
    marked = mark_possible(rows, ids, column)
    checked = marked.where("_possible").join(ids.select(column).distinct(), column, "left_anti").select(marked.columns)
    return marked.where("not _possible").union(checked).drop("_possible")
