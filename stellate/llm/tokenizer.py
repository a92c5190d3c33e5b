"""Byte-level BPE encoding inside Spark tasks.

The vocabulary file is read once where the job is built and its content
travels with the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import functools
import json

import numpy as np

# Words, numbers, other signs and white space, as byte-level BPE vocabularies of this family split text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for a ``tokenizers`` JSON file of a byte-level BPE model."""

    def __init__(self, content: str):
        import tiktoken

        self._content = content
        model = json.loads(content)
        of = _byte_of_character()
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.widths[i] = len(token)
        for token, i in special.items():
            self.widths[i] = len(token.encode())

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text as unsigned 32-bit integers; texts of special tokens become those tokens."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        except ValueError:  # about a million blanks in a row are too much for its pattern search
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, np.uint32)

    @functools.cached_property
    def _plain(self):
        """A slower encoder that gives the same ids and takes any text."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._content)


@functools.lru_cache(maxsize=2)
def load_encoder(content: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary."""
    return ByteBpe(content)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
