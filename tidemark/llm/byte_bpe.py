"""Byte-level BPE of texts of any length."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass, field

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How a text is split into words before their bytes are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space in a row that is more than tiktoken's pattern matcher can go back over.
LONG_SPACE = re.compile(r"\s{100000}")

SPECIAL = "<|endoftext|>"  # the last id


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file; the default folder is the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Tokens and ids of ``byte_bpe_50k.tiktoken``, a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizer_file("byte_bpe_50k.tiktoken", folder).splitlines())}


@dataclass
class ByteBpe:
    """The same vocabulary for two libraries: tiktoken, and the slower tokenizers for what that can't split.

    With ``special``, the string of the special token in a text is that one token,
    otherwise it is ordinary text. Both libraries load when the first text comes.
    """

    ranks: dict[bytes, int]
    definition: str
    special: bool = True
    _fast: tiktoken.Encoding | None = field(default=None, repr=False)
    _safe: Tokenizer | None = field(default=None, repr=False)

    @classmethod
    def load(cls, folder: str | None = None, special: bool = True) -> ByteBpe:
        return cls(read_vocabulary(folder), tokenizer_file("byte_bpe_50k.json", folder).decode(), special)

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 100000 and LONG_SPACE.search(text):
            if self._safe is None:
                self._safe = Tokenizer.from_str(self.definition)
                self._safe.encode_special_tokens = not self.special
            return np.array(self._safe.encode(text, add_special_tokens=False).ids, np.uint32)
        if self._fast is None:
            self._fast = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={SPECIAL: len(self.ranks)})
        if self.special and SPECIAL in text:
            return np.array(self._fast.encode(text, allowed_special="all"), np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())
