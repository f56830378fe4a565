"""Byte-level BPE tokens, fast: read a tokenizer's JSON file and encode with its vocabulary as byte ranks."""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken

# How byte-level tokenizers cut a text before merging bytes.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The visible character that stands for each byte in the file's vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteBpe:
    """Encodes as the file's own library does: no begin or end tokens, special strings in a text are special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or spec.get("normalizer")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = _letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ranks = {bytes(letters[c] for c in token): n for token, n in model["vocab"].items() if token not in self.special}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        if any(model["vocab"][token] != 256 + n for n, token in enumerate(merged)):
            raise ValueError(f"{path} numbers its tokens in another order than it merges them")
        self._encoding = tiktoken.Encoding("file", pat_str=UNITS, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def merge(self, unit: bytes) -> list[int]:
        """The token ids of bytes that are not cut first."""
        return self._encoding._encode_single_piece(unit)


@functools.cache
def load(path: str) -> ByteBpe:
    """One tokenizer for each file and process."""
    return ByteBpe(path)


SPLIT = regex.compile(UNITS)
