"""Helpers over loosely typed JSON payloads, parsed to VARIANT.

``from_json`` cannot tell an absent key from a JSON null, or the number 0 from
the text "0"; the payload rules need both distinctions, so bodies are parsed
once with ``try_parse_json`` and fields are read with typed ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_json(c: Column | str) -> Column:
    """Parse JSON text (or UTF-8 bytes) into a VARIANT; NULL when the whole text is not one JSON value.

    ``try_parse_json`` ignores what follows the first value, so the text is parsed as
    the first element of an array that must end right after it. The end is marked by
    the text's own hash, which no text can contain.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    end = F.sha2(col, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), col, F.lit(', "'), end, F.lit('"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == end) & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` holds, tested after the columns of ``df`` are computed.

    Spark moves a filter below the projections that parse a payload, and there parses the
    text anew for every field that the condition reads. A generator stays where it is.
    """
    return df.withColumn("_holds", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_holds")


def v_field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as a VARIANT; SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def v_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID for JSON null."""
    return F.schema_of_variant(v)


def v_present(v: Column) -> Column:
    """The key exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def v_is_number(v: Column) -> Column:
    t = v_type(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def v_text(v: Column) -> Column:
    """Value as text: strings unquoted, numbers and booleans as written, JSON null as NULL."""
    return F.when(v_present(v), F.try_variant_get(v, "$", "string"))


def v_decimal(v: Column, dtype: str = "decimal(18,2)") -> Column:
    """A JSON number, or text that parses as a decimal after trimming; else NULL."""
    t = v_type(v)
    return F.when(v_is_number(v) | (t == "STRING"), F.try_variant_get(v, "$", dtype))


def v_integral(v: Column) -> Column:
    """An integral JSON number, or text of an integer; else NULL (as bigint)."""
    t = v_type(v)
    num = F.try_variant_get(v, "$", "double")
    text = F.trim(F.try_variant_get(v, "$", "string"))
    return (
        F.when(v_is_number(v) & (num == F.floor(num)), F.try_variant_get(v, "$", "bigint"))
        .when((t == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    )


def v_array(v: Column) -> Column:
    """The value as an array of VARIANT elements; NULL when it is not an array.

    A shallow cast: unlike ``schema_of_variant`` it never walks nested values.
    """
    return F.try_variant_get(v, "$", "array<variant>")


def v_is_array(v: Column) -> Column:
    return F.coalesce(v_array(v).isNotNull(), F.lit(False))


def v_is_object(v: Column) -> Column:
    """The value is a JSON object (a shallow check)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def v_truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON value.

    False for an absent key, JSON null, false, numeric zero, empty text, and an
    empty array or object; true otherwise (the text "0" and "no" included).
    """
    arr = v_array(v)
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    t = v_type(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(arr.isNotNull(), F.array_size(arr) > 0)
        .when(obj.isNotNull(), F.size(obj) > 0)
        .when(t == "VOID", F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .otherwise(F.lit(True))
    )


class Fields:
    """Typed access to many fields of one VARIANT column, each extracted once.

    ``Fields(df, "_v", {"total": "$.total_price", ...}, containers={"lines"})``
    adds, in two projections, the sub-value of every path and (for scalar
    fields) its type name and text. The helpers below then read only those
    columns, so a rule that tests a field several times (present? number? empty
    text?) does not re-extract it from the document each time. Spark keeps the
    projections apart because their expressions are not cheap to repeat.
    """

    def __init__(self, df, vcol: str, paths: dict[str, str], containers: set[str] | frozenset = frozenset()):
        self.paths = paths
        self.containers = set(containers)
        staged = df.select("*", *[F.try_variant_get(F.col(vcol), p, "variant").alias(f"_f_{n}") for n, p in paths.items()])
        scalars = [n for n in paths if n not in self.containers]
        self.df = staged.select(
            "*",
            *[F.schema_of_variant(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in scalars],
            *[F.try_variant_get(F.col(f"_f_{n}"), "$", "string").alias(f"_s_{n}") for n in scalars],
        )

    @classmethod
    def over(cls, paths: dict[str, str], containers: set[str] | frozenset = frozenset()) -> "Fields":
        """An accessor for a DataFrame that already holds the staged columns of ``paths``."""
        f = cls.__new__(cls)
        f.paths, f.containers, f.df = paths, set(containers), None
        return f

    def drop_columns(self) -> list[str]:
        scalars = [n for n in self.paths if n not in self.containers]
        return [f"_f_{n}" for n in self.paths] + [f"_t_{n}" for n in scalars] + [f"_s_{n}" for n in scalars]

    def v(self, n: str) -> Column:
        return F.col(f"_f_{n}")

    def t(self, n: str) -> Column:
        return F.col(f"_t_{n}")

    def present(self, n: str) -> Column:
        return self.v(n).isNotNull() & (self.t(n) != "VOID")

    def is_number(self, n: str) -> Column:
        t = self.t(n)
        return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")

    def text(self, n: str) -> Column:
        """Strings unquoted, numbers and booleans as written, NULL for absent or JSON null."""
        return F.when(self.present(n), F.col(f"_s_{n}"))

    def truthy(self, n: str) -> Column:
        t = self.t(n)
        return (
            F.when(self.v(n).isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", F.col(f"_s_{n}") == "true")
            .when(self.is_number(n), F.try_variant_get(self.v(n), "$", "double") != 0)
            .when(t == "STRING", F.length(F.col(f"_s_{n}")) > 0)
            .when(t.startswith("ARRAY"), F.array_size(self.array(n)) > 0)
            .when(t.startswith("OBJECT"), t != "OBJECT<>")
            .otherwise(F.lit(True))
        )

    def truthy_text(self, n: str) -> Column:
        return F.when(self.truthy(n), self.text(n))

    def decimal(self, n: str, dtype: str = "decimal(18,2)") -> Column:
        return F.when(self.is_number(n) | (self.t(n) == "STRING"), F.try_variant_get(self.v(n), "$", dtype))

    def ts(self, n: str) -> Column:
        return self.text(n).try_cast("timestamp")

    def integral(self, n: str) -> Column:
        num = F.try_variant_get(self.v(n), "$", "double")
        text = F.trim(F.col(f"_s_{n}"))
        return F.when(self.is_number(n) & (num == F.floor(num)), F.try_variant_get(self.v(n), "$", "bigint")).when(
            (self.t(n) == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")
        )

    def id_text(self, n: str) -> Column:
        """An id as text; integral numbers without decimals."""
        num = F.try_variant_get(self.v(n), "$", "double")
        return F.when(
            self.is_number(n) & (num == F.floor(num)), F.try_variant_get(self.v(n), "$", "decimal(38,0)").cast("string")
        ).otherwise(self.text(n))

    def array(self, n: str) -> Column:
        return F.try_variant_get(self.v(n), "$", "array<variant>")
