"""HMAC-SHA256 as a Column expression (RFC 2104) from two nested ``sha2`` calls.

Spark has no ``hmac`` function. The two padded keys are derived on the driver
from the secret; the message bytes are hashed untouched. The padded keys are as
sensitive as the secret itself and appear in query plans, so plans and event
logs of jobs using this helper must be access-restricted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def _pads(secret: bytes) -> tuple[bytes, bytes]:
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_base64(message: Column, secret: bytes) -> Column:
    """Standard padded base64 of HMAC-SHA256(secret, message) for a binary column."""
    inner, outer = _pads(secret)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner)), message), 256))
    outer_digest = F.unhex(F.sha2(F.concat(F.lit(bytearray(outer)), inner_digest), 256))
    return F.base64(outer_digest)
