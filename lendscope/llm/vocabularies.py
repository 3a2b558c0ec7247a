"""Locate and read tokenizer files on the driver so they can be broadcast to the executors."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)


def read_vocabulary(path: str | Path) -> bytes:
    """Read a tokenizer file as bytes, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()
