"""Encoding whole texts with tokenizer files."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encoder = Callable[[list[str]], list[bytes]]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary of a byte-level tokenizer file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _as_ranks(kind: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Vocabulary and added tokens of a plain byte-level tokenizer whose ids follow its merges; None for any other."""
    split, added = kind["pre_tokenizer"] or {}, kind["added_tokens"]
    vocabulary = kind["model"].get("vocab")
    plain = (kind["model"].get("type", "BPE") == "BPE" and kind["normalizer"] is None and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
    if not plain:
        return None
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in kind["model"]["merges"]]
    special, names = {t["content"]: t["id"] for t in added}, _byte_names()
    words = {w: i for w, i in vocabulary.items() if w not in special}
    if len(words) != 256 + len(merged) or any(words.get(w) != 256 + i for i, w in enumerate(merged)):
        return None
    return {bytes(names[c] for c in w): i for w, i in words.items()}, special


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """An encoder for the tokenizer file ``path``: texts to their ids, packed as little-endian 32-bit numbers.

    ``.json`` files are read by tokenizers and ``.model`` files by sentencepiece. Where a ``.json`` file is a plain byte-level
    tokenizer, tiktoken gives the same ids from its vocabulary several times faster. No begin, end or added
    special tokens, no padding, no truncation.
    """
    if path.endswith(".model"):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [_packed(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        ranks = _as_ranks(json.load(file))
    if ranks is None:
        return encode
    import tiktoken
    fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks[0], special_tokens=ranks[1])

    def encode_fast(texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            try:
                found.append(fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes())
            except ValueError:  # a run of white space too long for its pattern matcher
                found += encode([text])
        return found

    return encode_fast
