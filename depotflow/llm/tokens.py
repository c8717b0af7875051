"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import partial

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# ``tiktoken`` gives up on texts with several hundred thousand blanks in a row.
LONG_BLANKS = 200_000
BLANKS = re.compile(rf"\s{{{LONG_BLANKS}}}")


def byte_values() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with a tokenizer file; special tokens written out in a text are ordinary text, unless asked for.

    A plain byte-level BPE file whose merges are numbered in order, as most are,
    gives the same ids through ``tiktoken``, four times as fast; any other file
    goes through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        if model.get("type", "BPE") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            return
        if any(not t["special"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            return
        vocab, byte_of = model["vocab"], byte_values()
        merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged == sorted(set(merged)) and len(merged) and max(vocab[c] for c in byte_of) < merged[0]:
            special = {token["content"]: token["id"] for token in added}
            ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if word not in special}
            self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str], special: bool = False) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; with ``special``, written special tokens get their own id."""
        if self.fast is None:
            return self._encode_plainly(texts, special)
        encode = partial(self.fast.encode, allowed_special="all") if special else self.fast.encode_ordinary
        return [self._encode_plainly([text], special)[0] if len(text) >= LONG_BLANKS and BLANKS.search(text)
                else np.array(encode(text), "<u4").tobytes() for text in texts]

    def _encode_plainly(self, texts: list[str], special: bool) -> list[bytes]:
        self.tokenizer.encode_special_tokens = not special
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
