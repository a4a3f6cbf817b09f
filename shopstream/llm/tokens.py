"""Token ids of texts in a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str):
    """A function from a text (null: empty) to its ids as an array of 32-bit numbers.

    The ids are those of the ``tokenizers`` file of the same vocabulary, which
    takes about four times as long to apply.  It is used where the faster
    library gives up: on about a million white-space characters in a row.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    def encode(text: str | None) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
        except ValueError:
            return np.array(_patient(path).encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


@lru_cache(maxsize=2)
def _patient(path: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")
