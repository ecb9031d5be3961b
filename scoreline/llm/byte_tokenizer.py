"""Byte-level BPE files of the ``tokenizers`` library, read for ``tiktoken``, which is several times as fast."""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken

#: How such files split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``tiktoken`` gives up on longer runs of white space; ``tokenizers`` doesn't.
_LONG_SPACE = re.compile(r"\s{50000}")


class ByteTokenizer:
    """Ids of texts, and ``tokens``: the bytes of each id."""

    def __init__(self, tokenizer_file: str):
        self._file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        # Such files write printable bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in (ranks | {k.encode(): v for k, v in special.items()}).items():
            self.tokens[i] = token

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._file)

    def encode(self, text: str, special: bool = False) -> list[int]:
        """The ids of a text; with ``special``, the names of special tokens in it stand for these."""
        if len(text) >= 50000 and _LONG_SPACE.search(text):
            self._slow.encode_special_tokens = not special
            return self._slow.encode(text, add_special_tokens=False).ids
        return self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
