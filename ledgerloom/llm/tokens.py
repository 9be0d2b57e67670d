"""A byte-level BPE vocabulary, read on the driver and sent to the tasks.

The vocabulary file is in the JSON format of the ``tokenizers`` library. Texts are
encoded by ``tiktoken`` with the same vocabulary and pattern, which gives the same
ids several times faster; the tests hold the two against each other.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

#: How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the file: printable ones for themselves, others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def read_vocabulary(path: str) -> str:
    """The file's text, after a check that it is of the kind this module encodes."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    return text


def vocabulary(text: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of byte strings, and of the special strings."""
    spec = json.loads(text)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    characters = byte_characters()
    return {bytes(characters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


def halves(text: str) -> dict[bytes, tuple[bytes, bytes]]:
    """The two tokens that each merged token is made of."""
    characters = byte_characters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in json.loads(text)["model"]["merges"])
    split = [tuple(bytes(characters[c] for c in half) for half in pair) for pair in pairs]
    return {left + right: (left, right) for left, right in reversed(split)}


@lru_cache(maxsize=2)
def encoder(text: str):
    """A function from a text to its ids, kept for the life of the worker."""
    import tiktoken

    ranks, special = vocabulary(text)
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda document: np.array(encoding.encode(document, allowed_special="all"), np.uint32)
