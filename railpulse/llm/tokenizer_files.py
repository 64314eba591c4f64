"""Read tokenizer files and check whether a tokenizer supports per-word encoding."""

from __future__ import annotations

import os
from pathlib import Path

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Tokenizer steps that lowercase the text, split it into letter runs, single digits and symbol
# runs, and drop whitespace. None of them uses context across a whitespace boundary.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def read_tokenizer(path: str | None = None) -> str:
    """Return a tokenizer file's JSON, defaulting to the end-of-word BPE in `$TOKENIZER_DIR`."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return file.read_text(encoding="utf-8")


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether per-word encoding is known to give the same ids as encoding the full text."""
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normalizers == _WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(token.split() == [token] for token in added_tokens)
    )
