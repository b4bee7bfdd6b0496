"""HMAC-SHA256 request signatures as Spark expressions.

The station service signs each request with HMAC-SHA256 over the name-ordered parameters.  The
key's inner and outer pads are derived once on the driver (standard HMAC, RFC 2104) and the two
hashes run as ``sha2`` over binary columns, so a request table of any size is signed inside
generated code.  The padded key is part of the plan: use a throw-away key for plans that are
logged, and sign with the real secret inside the transport.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("latin-1")
    if len(key) > BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the Latin-1 bytes of ``message`` keyed by ``secret``."""
    inner, outer = _pads(secret)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(message, "ISO-8859-1")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_hash), 256)


def station_request_message(api_key: str, station_id: Column, start_ts: Column, end_ts: Column,
                            t: Column) -> Column:
    """The signed text: parameter names in alphabetical order, each followed by its value."""
    return F.concat(
        F.lit("api-key"), F.lit(api_key),
        F.lit("end-timestamp"), end_ts.cast("string"),
        F.lit("start-timestamp"), start_ts.cast("string"),
        F.lit("station-id"), station_id.cast("string"),
        F.lit("t"), t.cast("string"),
    )
