"""AES-GCM column expressions evaluated in the JVM.

Every ciphertext is ``IV(12) || ciphertext || tag(16)`` with a fresh random IV
per value.  Additional authenticated data (AAD) binds a value to its place, so
a value moved to another row, column, block or table fails to open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _mode() -> Column:
    return F.lit("GCM")


def _pad() -> Column:
    return F.lit("DEFAULT")


def _random_iv() -> Column:
    return F.lit(b"")


def _bin(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("binary")


def seal(value: Column, key: Column, aad: Column) -> Column:
    """Encrypt and authenticate ``value`` (binary or string) under ``key``."""
    return F.aes_encrypt(_bin(value), key, _mode(), _pad(), _random_iv(), _bin(aad))


def open_sealed(ct: Column, key: Column, aad: Column) -> Column:
    """Decrypt; a wrong key, AAD or a flipped byte fails the query."""
    return F.aes_decrypt(ct, key, _mode(), _pad(), _bin(aad))


def try_open(ct: Column, key: Column, aad: Column) -> Column:
    """Decrypt; NULL where the tag does not verify."""
    return F.try_aes_decrypt(ct, key, _mode(), _pad(), _bin(aad))


def b64(c: Column) -> Column:
    """Base64 without line breaks, safe inside one text record."""
    return F.regexp_replace(F.base64(c), "[\r\n]", "")
