"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

All new words of a slice are encoded together. Their characters lie in one flat
symbol array; each round finds the best-ranked pair of every word at once,
merges its leftmost occurrences in all words together and compacts the array,
until no word has a pair left. No piece of the vocabulary reaches across the
start of a word, so words can be encoded once each and looked up after that.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ctrflow.llm.batches import slices
from ctrflow.llm.tables import read_table

MARK = "▁"  # what the vocabulary writes for a space
NONE = np.iinfo(np.int64).max
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class PieceCoder:
    """Encodes and decodes with the BPE model in `path`.

    Supports models that leave text as it is (identity normalisation, a space
    put before the text, extra spaces kept) and fall back to bytes.
    """

    def __init__(self, path: str, cached_chars: int = 3_000_000) -> None:
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only identity normalisation with a leading space is supported")
        pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece reaches across the start of a word")
        self.bos, self.eos = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.byte_ids = np.zeros(256, dtype=np.uint32)
        self.texts: list[bytes] = []
        self.is_byte = np.zeros(len(model.pieces), dtype=bool)
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.is_byte[i] = True
            self.texts.append(bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else
                              model.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                              else p.piece.replace(MARK, " ").encode())
        #: Symbol of each character: its piece, or below 0 where it has none.
        self.chars = -1 - np.arange(0x110000, dtype=np.int64)
        for p, (i, _) in pieces.items():
            if len(p) == 1:
                self.chars[ord(p)] = i
        #: Each way to put a piece together from two, as left * size + right, with the piece's rank and id.
        levels = {s: r for r, s in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        self.size = len(model.pieces)
        ways = [(pieces[p[:k]][0] * self.size + pieces[p[k:]][0], levels[s], i) for p, (i, s) in pieces.items()
                for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        table = np.array(sorted(ways), dtype=np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.merged = table.T.copy()
        self.words: dict[str, bytes] = {}
        self.cached_chars, self.chars_held = cached_chars, 0

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; rank NONE where it makes none."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers. A word starts with its space."""
        flat = np.frombuffer("".join(words).replace(" ", MARK).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.chars[flat]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ended_symbols, ended_owner = [], []
        rank, made = self._neighbours(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == NONE
            if over.any():
                ended_symbols.append(symbols[over])
                ended_owner.append(owner[over])
                symbols, owner, rank, made, best = (x[~over] for x in (symbols, owner, rank, made, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping occurrences every second one counts, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            at = self._in_turn(at, symbols, owner, rank, made)
            symbols[at] = made[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
            touched = np.zeros(len(symbols), dtype=bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            self._refresh(np.flatnonzero(touched), symbols, owner, rank, made)
        symbols = np.concatenate(ended_symbols) if ended_symbols else symbols
        owner = np.concatenate(ended_owner) if ended_owner else owner
        order = np.argsort(owner, kind="stable")
        return self._ids(symbols[order], owner[order], len(words))

    def _neighbours(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, made = np.full(len(symbols), NONE), np.zeros(len(symbols), dtype=np.int64)
        self._refresh(np.arange(len(symbols)), symbols, owner, rank, made)
        return rank, made

    def _refresh(self, at: np.ndarray, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, made: np.ndarray) -> None:
        """Looks up the pairs that start at the given places anew."""
        rank[at] = NONE
        at = at[at + 1 < len(symbols)]
        at = at[owner[at] == owner[at + 1]]
        rank[at], made[at] = self._pairs(symbols[at], symbols[at + 1])

    def _in_turn(self, at: np.ndarray, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Leaves only the leftmost merge in words where it could open a pair that ranks as high as the next merge."""
        again = at[(np.diff(owner[at], prepend=-1) == 0) | (np.diff(owner[at], append=-1) == 0)]
        if not len(again):
            return at
        new, last = made[again], len(symbols) - 1
        left, right = np.maximum(again - 1, 0), np.minimum(again + 2, last)
        opened = np.minimum(self._pairs(new, new)[0], np.minimum(
            np.where(owner[left] == owner[again], self._pairs(symbols[left], new)[0], NONE),
            np.where(owner[right] == owner[again], self._pairs(new, symbols[right])[0], NONE)))
        held = np.isin(owner[at], owner[again[opened <= rank[again]]], kind="table")
        return at[~held | (np.diff(owner[at], prepend=-1) != 0)]

    def _ids(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> list[bytes]:
        """Bytes take the place of characters that have no piece; then one value per word."""
        ascii_only = (symbols < 0) & (symbols >= -128)
        symbols[ascii_only] = self.byte_ids[-1 - symbols[ascii_only]]
        if len(wide := np.flatnonzero(symbols < 0)):
            parts = [self.byte_ids[list(chr(-1 - s).encode("utf-8", "replace"))] for s in symbols[wide].tolist()]
            lengths = np.ones(len(symbols), dtype=np.int64)
            lengths[wide] = [len(p) for p in parts]
            is_wide = np.repeat(symbols < 0, lengths)
            symbols, owner = np.repeat(symbols, lengths), np.repeat(owner, lengths)
            symbols[is_wide] = np.concatenate(parts)
        data = symbols.astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=n)) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text between begin and end id, as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            spaced = f" {text}".replace(MARK, " ") if text else ""
            split.append([w[1:] for w in re.findall(" +[^ ]*", spaced)] if "  " in spaced else spaced.split(" ")[1:])
        if self.chars_held > self.cached_chars:
            self.words.clear()
            self.chars_held = 0
        new = list(set().union(*split).difference(self.words))
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            self.words.update(zip(part, self.encode_words([f" {w}" for w in part]), strict=True))
        self.chars_held += sum(map(len, new))
        begin, end = (np.array([x], dtype="<u4").tobytes() for x in (self.bos, self.eos))
        return [b"".join([begin, *map(self.words.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 become U+FFFD each."""
        numbers = np.frombuffer(ids, dtype="<u4")
        data = b"".join(map(self.texts.__getitem__, numbers.tolist()))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = "".join(c if not "\udc80" <= c <= "\udcff" else "�" for c in data.decode("utf-8", "surrogateescape"))
        shown = numbers[(numbers != self.bos) & (numbers != self.eos)]
        return text[1:] if text.startswith(" ") and len(shown) and not self.is_byte[shown[0]] and shown[0] else text


@lru_cache(maxsize=2)
def coder(path: str) -> PieceCoder:
    """One coder per Python worker, kept between tasks."""
    return PieceCoder(path)


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text: (key, ids), ids as little-endian unsigned 32-bit integers.

    A NULL text is empty, and an empty text gives the begin and end ids alone.
    Rows are encoded where they are, so repeated rows and keys don't matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            ids = coder(model).encode(t or "" for t in part.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(ids, pa.binary())], names=[key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Turns the rows of `encode_texts` back into text: (key, ids, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            texts = [coder(model).decode(x or b"") for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(key), part.column("ids"), pa.array(texts, pa.string())],
                                             names=[key, "ids", "text"])

    return encoded.select(key, "ids").mapInArrow(
        run, f"{key} {encoded.schema[key].dataType.simpleString()}, ids binary, text string")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every row of `documents`: token counts and digests of ids and text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = decode_ids(encode_texts(read_table(spark, root, "documents"), model), model)
    return both.selectExpr("doc_id", "CAST(octet_length(ids) / 4 AS LONG) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
                           "sha2(CAST(text AS BINARY), 256) AS decoded_sha256")
