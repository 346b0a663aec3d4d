"""Byte-level BPE ids of whole texts, from the vocabulary in a tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The splitting pattern needs stack for every character of a white-space run; longer runs take the slower way.
LONG_GAP = 10_000


class ByteCoder:
    """Encodes with the byte-level BPE tokenizer in `path`, special tokens in texts taken as ordinary text.

    The ids are those of the `tokenizers` library; merging runs in `tiktoken`,
    which needs a sixth of its time. Only texts with very long runs of white
    space go through `tokenizers` itself.

    `marks` are further special tokens, with the ids after the tokenizer's own.
    Texts may hold them as such, but then none of the tokenizer's special tokens.
    """

    def __init__(self, path: str, marks: tuple[str, ...] = ()) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        vocabulary, special = rules["model"]["vocab"], {t["content"] for t in rules["added_tokens"]}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in rules["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary aren't in the order of its merges")
        # Visible Latin-1 characters stand for their own byte, and characters from 256 on for the other bytes in turn.
        visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for t, i in ranks.items() if t.startswith(b" ")]] = True
        self.path, self.size = path, len(self.opens)
        first = 1 + max([*vocabulary.values(), *[t["id"] for t in rules["added_tokens"]]])
        self.marks = {m: first + i for i, m in enumerate(marks)}
        self.widths = np.zeros(first + len(marks), dtype=np.int32)
        for piece, i in [*ranks.items(), *[(m.encode(), i) for m, i in self.marks.items()]]:
            self.widths[i] = len(piece)
        self.merger = tiktoken.Encoding("byte pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.marks)
        self.long_gap = re.compile(rf"\s{{{LONG_GAP}}}")

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self._ids(text).astype("<u4", copy=False).tobytes() for text in texts]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of single words without spaces, each with a space before it: flat, and how many each word has."""
        plain = np.fromiter(map(str.isprintable, words), dtype=bool, count=len(words))
        # In printable words only the spaces between them are white space, and each opens a piece of its own.
        joined = "".join([f" {w}" for w, p in zip(words, plain, strict=True) if p])
        ids = [self._ids(joined), *[self._ids(f" {w}") for w, p in zip(words, plain, strict=True) if not p]]
        starts = np.flatnonzero(self.opens[ids[0]])
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[plain], lengths[~plain] = np.diff(starts, append=len(ids[0])), [len(x) for x in ids[1:]]
        # Back to the order of the words.
        order = np.argsort(np.repeat(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]),
                                     np.concatenate([lengths[plain], lengths[~plain]])), kind="stable")
        return np.concatenate(ids)[order], lengths

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text, and where each starts and ends in it; a character cut by pieces belongs to all of them."""
        ids = self._ids(text)
        ends = np.cumsum(self.widths[ids])
        character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80, dtype=np.int32)
        return ids.astype(np.int32), character[ends - self.widths[ids]] - 1, character[ends - 1]

    def _ids(self, text: str) -> np.ndarray:
        if len(text) >= LONG_GAP and self.long_gap.search(text):
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.path)
            whole.encode_special_tokens = not self.marks
            whole.add_special_tokens(list(self.marks))
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.merger.encode_to_numpy(text, allowed_special=set(self.marks), disallowed_special=())


@lru_cache(maxsize=2)
def byte_coder(path: str, marks: tuple[str, ...] = ()) -> ByteCoder:
    """One coder per Python worker, kept between tasks."""
    return ByteCoder(path, marks)
