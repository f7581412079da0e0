"""Column helpers shared by the operators. Every helper returns a ``Column``
built from Spark's own functions, so it stays inside whole-stage codegen."""

from dropyard.functions.columns import (
    as_timestamp,
    fulfilled,
    normalize_sku,
    nonblank,
    order_value,
    utc_date,
)
from dropyard.functions.variant import (
    parse_json,
    v_array,
    v_decimal,
    v_field,
    v_integral,
    v_is_array,
    v_is_number,
    v_is_object,
    v_present,
    v_text,
    v_truthy,
    v_type,
)
from dropyard.functions.crypto import hmac_sha256_base64

__all__ = [
    "as_timestamp",
    "fulfilled",
    "hmac_sha256_base64",
    "normalize_sku",
    "nonblank",
    "order_value",
    "parse_json",
    "utc_date",
    "v_array",
    "v_decimal",
    "v_field",
    "v_integral",
    "v_is_array",
    "v_is_number",
    "v_is_object",
    "v_present",
    "v_text",
    "v_truthy",
    "v_type",
]
