"""Resolve file paths for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return ``name`` if it is absolute, otherwise resolve it against ``tokenizer_dir`` or ``$TOKENIZER_DIR``.

    The path is local to the submitting machine. The file's contents are broadcast, so executors do not need a copy.
    """
    if Path(name).is_absolute():
        return Path(name)
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"give the full path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(tokenizer_dir, name)
