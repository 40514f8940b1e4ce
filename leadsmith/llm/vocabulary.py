"""Rank files of byte-level tokenizers: one token per line, in base64, with its id."""

from __future__ import annotations

import base64
import os

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids; the file is read where the session starts."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
