"""What token counting and encoding share: a byte-level BPE vocabulary file and its way to cut text into words."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_vocabulary() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """``token_id`` by bytes, ``token`` (bytes) by id, special strings, and the merges: ``rank`` of two ids (the left one
    shifted by 32 bits) and the ``merged`` id by rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda s: bytes(letters[c] for c in s)
        self.token_id = {as_bytes(s): i for s, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank, self.merged = {}, []
        for rank, (a, b) in enumerate(pairs):
            a, b = as_bytes(a), as_bytes(b)
            self.rank[self.token_id[a] << 32 | self.token_id[b]] = rank
            self.merged.append(self.token_id[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: b for b, i in self.token_id.items()} | {i: s.encode() for s, i in self.special.items()}
        self.byte_ids = [self.token_id[bytes([b])] for b in range(256)]
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def cut(self, text: str) -> tuple[str, list[str]]:
        """A head and what follows each of the later blanks, if the text's words can be told for each part alone.

        A single blank always begins a word. Texts with repeated blanks or special strings are all head.
        """
        if "  " in text or any(s in text for s in self.special):
            return text, []
        head, *rest = text.split(" ")
        return head, rest

    def words(self, text: str) -> list[str]:
        """The text's words in order; a special string is a word of its own."""
        if not any(s in text for s in self.special):
            return WORD.findall(text)
        parts = self._special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORD.findall(part))]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """Read once for each Python worker."""
    return Vocabulary(path)
