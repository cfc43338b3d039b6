"""AES-GCM for code that runs in Python tasks, in the format of Spark's ``aes_encrypt``.

Uses the OpenSSL library that Python's own ``hashlib`` is linked with.
"""

from __future__ import annotations

import _hashlib
import ctypes
import os
from functools import lru_cache

IV, TAG = 12, 16
SET_IV_LENGTH, GET_TAG, SET_TAG = 0x9, 0x10, 0x11  # OpenSSL's control numbers for authenticated ciphers


@lru_cache
def _openssl() -> ctypes.CDLL:
    library = ctypes.CDLL(_hashlib.__file__)
    for name in ("EVP_CIPHER_CTX_new", "EVP_aes_128_gcm", "EVP_aes_192_gcm", "EVP_aes_256_gcm"):
        getattr(library, name).restype = ctypes.c_void_p
    return library


def _run(key: bytes, iv: bytes, data: bytes, aad: bytes, tag: bytes | None) -> bytes | None:
    """Encrypt and append the tag; with ``tag`` decrypt, None if it does not verify."""
    ssl, length = _openssl(), ctypes.c_int()
    cipher = ctypes.c_void_p(getattr(ssl, f"EVP_aes_{8 * len(key)}_gcm")())
    context = ctypes.c_void_p(ssl.EVP_CIPHER_CTX_new())
    kind = "Encrypt" if tag is None else "Decrypt"
    init, update, final = (getattr(ssl, f"EVP_{kind}{step}") for step in ("Init_ex", "Update", "Final_ex"))
    out = ctypes.create_string_buffer(len(data) + TAG)
    try:
        good = (init(context, cipher, None, None, None) and ssl.EVP_CIPHER_CTX_ctrl(context, SET_IV_LENGTH, len(iv), None)
                and init(context, None, None, key, iv) and update(context, None, ctypes.byref(length), aad, len(aad))
                and update(context, out, ctypes.byref(length), data, len(data)))
        if not good:
            raise RuntimeError("AES-GCM failed")
        if tag is not None and not ssl.EVP_CIPHER_CTX_ctrl(context, SET_TAG, TAG, ctypes.c_char_p(tag)):
            raise RuntimeError("AES-GCM failed")
        if not final(context, ctypes.byref(out, len(data)), ctypes.byref(length)):
            return None
        if tag is None:
            made = ctypes.create_string_buffer(TAG)
            ssl.EVP_CIPHER_CTX_ctrl(context, GET_TAG, TAG, made)
            return out.raw[:len(data)] + made.raw
        return out.raw[:len(data)]
    finally:
        ssl.EVP_CIPHER_CTX_free(context)


def seal_bytes(data: bytes, key: bytes, aad: str) -> bytes:
    iv = os.urandom(IV)
    return iv + _run(key, iv, data, aad.encode(), None)


def open_bytes(sealed: bytes, key: bytes, aad: str) -> bytes:
    """Decrypt; a wrong key, AAD or a flipped byte fails."""
    data = _run(key, sealed[:IV], sealed[IV:-TAG], aad.encode(), sealed[-TAG:])
    if data is None:
        raise ValueError("sealed data was altered, moved or sealed under another key")
    return data
