"""Digests of byte strings."""

import hashlib


def sha256_hex(data: bytes) -> str:
    """Lower-case hexadecimal SHA-256 digest."""
    return hashlib.sha256(data).hexdigest()
