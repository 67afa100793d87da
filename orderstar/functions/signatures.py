"""HMAC-SHA256 signatures as a Column expression (RFC 2104).

Spark has no HMAC function, so the construction is written out:
``H((K ^ opad) || H((K ^ ipad) || message))`` with SHA-256 and a 64-byte block.
The key pads are computed once on the Spark driver from the secret; they are
as sensitive as the secret itself and appear in query plans, so plans and logs
of signature checks must be treated as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64


def _key_pads(secret: bytes) -> tuple[bytes, bytes]:
    key = hashlib.sha256(secret).digest() if len(secret) > BLOCK_SIZE else secret
    key = key.ljust(BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256(body: Column, secret: bytes) -> Column:
    """Raw 32-byte HMAC-SHA256 of a binary column under ``secret``."""
    inner, outer = _key_pads(secret)
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), body), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer), inner_hash), 256))


def hmac_sha256_base64(body: Column, secret: bytes) -> Column:
    """Standard padded base64 of the HMAC, as signature headers carry it."""
    return F.base64(hmac_sha256(body, secret))


def signature_matches(body: Column, header: Column, secret: bytes) -> Column:
    """True exactly when the header equals the expected signature.

    An empty or missing header, or an empty secret, never matches.
    """
    if not secret:
        return F.lit(False)
    expected = hmac_sha256_base64(body, secret)
    return F.coalesce((F.length(header) > 0) & (header == expected), F.lit(False))
