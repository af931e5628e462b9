"""Byte-level BPE vocabularies of public tokenizers."""

from __future__ import annotations

import base64
import json
import os

# How the vocabularies split a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts without two white-space characters in a row; it needs no look-ahead.
SINGLE_SPACE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranks_of_rank_file(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def ranks_of_tokenizer_json(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from a byte-level BPE tokenizer's JSON.

    Such files write each byte as a printable character: printable Latin-1
    bytes as themselves, the others as the characters from 256 on.
    """
    model = json.loads(content)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"] for t in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
