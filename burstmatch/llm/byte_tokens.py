"""Token ids of whole texts with a byte-level tokenizer file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

# How such tokenizers cut a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte-level vocabularies write each byte as a character: printable ones as
# they are, the others in order from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {c: c for c in _PRINTABLE} | {
    256 + i: b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The pattern's search needs memory for every character of white space in a row.
_LONG_GAP = re.compile(r"\s{50000}")


class ByteTokenizer:
    """Ids as the tokenizers library gives them. ``entries`` has the bytes of
    each ordinary id; ``size`` is the number of ids."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(_BYTE_OF[ord(c)] for c in entry): i
                 for entry, i in described["model"]["vocab"].items() if entry not in special}
        self.entries = {i: entry for entry, i in ranks.items()}
        self.size = 1 + max([*ranks.values(), *special.values()])
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.tokenizer_file = tokenizer_file

    def ids(self, text: str | None, special: bool = True) -> np.ndarray:
        """The ids of a text, without any added at its ends. The strings of
        special tokens give their ids, or with ``special`` off those of plain text."""
        if not text:
            return np.zeros(0, np.uint32)
        if len(text) > 50000 and _LONG_GAP.search(text):
            from tokenizers import Tokenizer
            library = Tokenizer.from_file(self.tokenizer_file)
            library.encode_special_tokens = not special
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@functools.lru_cache(maxsize=2)
def byte_tokenizer(tokenizer_file: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each worker."""
    return ByteTokenizer(tokenizer_file)
