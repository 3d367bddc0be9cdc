"""Deterministic seller SKUs for products a catalog does not have yet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.text import _col

BASE26_DIGITS = "0123456789ABCDEFGHIJKLMNOP"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _last(text: Column, n: int) -> Column:
    return F.substring(F.concat(F.lit("0" * n), text), -n, n)


def generate_sku(tenant, key, salt: str = "") -> Column:
    """Four letters, a hyphen and six of A-Z0-9, e.g. 'QXJD-4K9Z0B'.

    The value is a SHA-256 hash of (salt, tenant, key), so every task, retry and run
    agrees on it. Two 60-bit slices of the digest are written in base 26 (as letters)
    and base 36; the last digits of each slice are kept.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(salt), _col(tenant), _col(key)), 256)
    letters = F.translate(_last(F.conv(F.substring(digest, 1, 15), 16, 26), 4), BASE26_DIGITS, LETTERS)
    mixed = _last(F.conv(F.substring(digest, 16, 15), 16, 36), 6)
    return F.concat(letters, F.lit("-"), mixed)
