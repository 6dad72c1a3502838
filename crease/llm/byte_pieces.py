"""Token ids of byte-level tokenizers, with each distinct piece of text encoded once.

Byte-level tokenizers split a text into runs of letters, digits, signs or white space, where
one space may lead a run, and never merge across runs. A text is therefore cut where a
run surely ends: after an ASCII letter that no letter follows, and before ASCII white space
that follows anything else. What stands between two cuts is a piece. It gets the same ids
alone as within its text, so each distinct one goes through the tokenizer once and is then
copied to wherever it occurs. Tokenizers of any other make encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crease.llm.words import BLOCK_BYTES, blocks

EVERYTHING = (np.ones(256, bool), np.arange(256, dtype=np.uint8))
_KNOWN_PIECES = 3_000_000
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SAFE_CUT = re.compile(rb"(?<=[A-Za-z])(?= )")


def splits_into_runs(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer changes no characters and splits texts into runs, as pieces need it."""
    made = json.loads(tokenizer.to_str())
    split = made["pre_tokenizer"] or {}
    return made["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


class PieceTable:
    """The ids of all pieces met so far, in order of the pieces' codes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.in_pieces = splits_into_runs(tokenizer)
        self.special = [str(t).encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.codes, self.begins, self.sizes, self.ids = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint32))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        sizes, ids = self._encode(pieces)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        every = np.append(self.codes, codes)
        order = np.argsort(every)
        self.codes, self.begins, self.sizes = every[order], np.append(self.begins, begins)[order], np.append(self.sizes, sizes)[order]
        self.ids = np.append(self.ids, ids)

    def _cuts(self, raw: np.ndarray) -> np.ndarray:
        solid = ~_SPACE[raw] & (raw < 0x80)
        solid[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)  # the second byte of U+00C0 to U+07FF, where no white space is
        cut = np.flatnonzero((_LETTER[raw[:-1]] & ~_LETTER[raw[1:]] & (raw[1:] < 0x80)) | (solid[:-1] & _SPACE[raw[1:]])) + 1
        text = raw.tobytes()
        for token in self.special:  # these are whole, whatever they are made of
            for found in re.finditer(re.escape(token), text):
                cut = cut[(cut <= found.start()) | (cut >= found.end())]
        return cut

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; all must be strings."""
        if not self.in_pieces:
            yield from (self._encode([text])[1] for text in texts.to_pylist())
            return
        for b in blocks(texts, EVERYTHING, cuts=self._cuts):
            codes, first, which = np.unique(b.codes, return_index=True, return_inverse=True)
            if len(self.codes) > _KNOWN_PIECES:
                self._forget()
            new = np.flatnonzero(~np.isin(codes, self.codes, assume_unique=True))
            if len(new):
                raw, at = b.raw.tobytes(), first[new]
                self._learn(codes[new], [raw[s:e].decode() for s, e in zip(b.starts[at].tolist(), b.ends[at].tolist())])
            slot = np.searchsorted(self.codes, codes)[which]
            sizes = self.sizes[slot]
            total = np.concatenate([[0], np.cumsum(sizes)])
            every = self.ids[np.repeat(self.begins[slot] - total[:-1], sizes) + np.arange(total[-1])]
            yield from np.split(every, total[b.first[1:-1]])


def parts_of(text: str | None, size: int = BLOCK_BYTES) -> list[str]:
    """A text in parts of about ``size`` bytes that can be encoded one by one; null is empty."""
    if not text or len(text) < size:
        return [text or ""]
    raw, parts, low = text.encode(), [], 0
    while found := _SAFE_CUT.search(raw, low + size):
        parts.append(raw[low : found.start()].decode())
        low = found.start()
    return [*parts, raw[low:].decode()]


_tables: dict[str, PieceTable] = {}


def token_ids(texts: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """Ids of each text under a tokenizer given as JSON, without its special tokens. Long texts are encoded in parts."""
    if tokenizer not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _tables[tokenizer] = PieceTable(Tokenizer.from_str(tokenizer))
    table = _tables[tokenizer]
    parts = [parts_of(text) if table.in_pieces else [text or ""] for text in texts.to_pylist()]
    found = table.encode(pa.array(chain.from_iterable(parts), pa.large_string()))
    for own in parts:
        yield next(found) if len(own) == 1 else np.concatenate([next(found) for _ in own])
