"""Deterministic pseudo-random values, hashed from a seed and a key so that task retries give the same result."""

from __future__ import annotations


def hash_fold(key: str, num_folds: int, seed: int = 42) -> str:
    """Hash a key to a fold index that is independent of other rows and reproducible on any system with MD5."""
    return f"int(bigint(conv(substr(md5(concat('{seed}:', {key})), 1, 8), 16, 10)) % {num_folds})"


def random_sort_key(seed: int, *keys: str) -> str:
    """Return a sort key that gives a different pseudo-random row order for each seed."""
    return f"xxhash64({seed}L, {', '.join(keys)})"
