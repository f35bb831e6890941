"""Locate and read vocabulary files. Only the driver reads them; tasks receive their contents."""

import os
from pathlib import Path


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under TOKENIZER_DIR if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
