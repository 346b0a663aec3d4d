"""Chat formatting with offset-aligned loss masks.

A conversation is rendered as one string and encoded once with offsets. Turn
texts are sorted spans of that string and tokens are sorted spans too, so the
tokens of the assistant's texts are found by binary search. Turn marks are
special tokens, which no ordinary token can reach across: the mask starts and
ends exactly where a text does.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ctrflow.llm.byte_pieces import byte_coder

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)

SEGMENT_SCHEMA = ("conv_id long, segment int, n_turns int, formatted string, ids array<int>, "
                  "loss_mask array<boolean>, token_starts array<int>, token_ends array<int>")


def escape(text: str) -> str:
    """Puts a backslash into every '<|', so no text can hold a mark; '<\\|' gets another one."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The formatted string, and the sorted spans (start, end) of the assistant's texts in it."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    pairs = np.array(spans, dtype=np.int64).reshape(-1, 2)
    return "".join(out), pairs[:, 0], pairs[:, 1]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
    """True for tokens that overlap a span. Both lists are sorted; spans don't overlap."""
    mask = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(mask, np.searchsorted(ends, span_starts, side="right"), 1)
    np.add.at(mask, np.searchsorted(starts, span_ends, side="left"), -1)
    return np.cumsum(mask)[:-1] > 0


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted string, as they were before escaping."""
    return [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def masked_text(formatted: str, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The unescaped text under the mask, one string per run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def _by_conversation(batches: Iterator[pa.RecordBatch], segment_chars: int) -> Iterator[tuple[int | None, int, list]]:
    """(conv_id, segment, turns) from rows sorted by conversation; a very long one comes in several segments."""
    now, segment, turns, size, first = None, 0, [], 0, True
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if not first and (conv != now or size >= segment_chars):
                yield now, segment, turns
                segment, turns, size = (segment + 1 if conv == now else 0), [], 0
            now, first = conv, False
            turns.append((role or "", text or ""))
            size += len(text or "")
    if not first:
        yield now, segment, turns


def format_conversations(rows: DataFrame, tokenizer: str, segment_chars: int = 4_000_000) -> DataFrame:
    """Formats, encodes and masks conversations given as rows of (conv_id, turn, role, text).

    Turns go by `turn`, then by role and text where it repeats; NULL turns come
    first, and a NULL role or text is empty. Repeated rows are turns of their
    own. Rows with NULL conv_id form one conversation. A conversation longer than
    `segment_chars` is cut between turns into several rows, so that a task never
    holds more than that; marks are special tokens, so the tokens are the same.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_coder(tokenizer, (START, TEXT, END))
        schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int32()), ("n_turns", pa.int32()),
                            ("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
                            ("token_starts", pa.list_(pa.int32())), ("token_ends", pa.list_(pa.int32()))])
        out, size = [], 0
        for conv, segment, turns in _by_conversation(batches, segment_chars):
            text, span_starts, span_ends = render(turns)
            ids, starts, ends = encoder.encode_with_offsets(text)
            mask = mask_tokens(starts, ends, span_starts, span_ends)
            out.append({"conv_id": conv, "segment": segment, "n_turns": len(turns), "formatted": text, "ids": ids,
                        "loss_mask": mask, "token_starts": starts, "token_ends": ends})
            size += len(text)
            if size > 1_000_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return (rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENT_SCHEMA))


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Per conversation: turns and loss text read back from the formatted output, as counts and SHA-256 digests.

    Takes the rows of `format_conversations` in the order that it gives them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        state = None

        def closed() -> dict:
            conv, n, turns, chars, loss, formatted = state
            return {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": formatted}

        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                conv, segment, text = (batch.column(c)[i].as_py() for c in ("conv_id", "segment", "formatted"))
                if segment == 0:
                    if state:
                        out.append(closed())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                mask, starts, ends = (np.asarray(batch.column(c)[i].values) if c != "loss_mask" else
                                      np.asarray(batch.column(c)[i].values.to_numpy(zero_copy_only=False))
                                      for c in ("loss_mask", "token_starts", "token_ends"))
                for said in masked_text(text, mask, starts, ends):
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist(out, schema)
        if state:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    return segments.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


def formatted_conversations(rows: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Formats every conversation and returns what the output holds, one row per conversation."""
    return digest_conversations(format_conversations(rows, os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
