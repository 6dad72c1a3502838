"""Language identification by a bidirectional gated recurrent network over bytes.

One recurrent layer reads each stretch of text forwards, another backwards. From both
states every byte position gets a probability for each language; a document's
probabilities are pooled over all its positions. The network is trained in numpy by
backpropagation through time.

Whole texts are read, in stretches of a fixed number of bytes that start from an empty
state, so thousands of them run side by side. Training uses a bounded sample: for every
language about ``DOCUMENTS`` documents, and from each ``STRETCHES`` stretches that lie
anywhere in the text. All else covers every row.

Texts without a letter (null and empty ones too) are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.words import blocks

UNDETERMINED = "und"
STRETCH = 64
UNITS = 12
DOCUMENTS = 1200
STRETCHES = 6
STEPS = 350
BATCH = 256
_PAD = 256
_AT_ONCE = 2048
_ASCII_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ByteGRU:
    """Weights for both directions: input tables by byte, recurrent matrices, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def initial(cls, languages: list[str], units: int = UNITS, seed: int = 0) -> ByteGRU:
        draw = np.random.default_rng(seed)
        shapes = {"input": (2, 257, 3 * units), "state": (2, units, 3 * units), "out": (2 * units, len(languages)), "bias": (len(languages),)}
        scale = {"input": 0.3, "state": units**-0.5, "out": units**-0.5, "bias": 0.0}
        return cls(languages, {k: (draw.standard_normal(s) * scale[k]).astype(np.float32) for k, s in shapes.items()})

    def states(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Both directions' states at every position: an array of time, text and unit."""
        w, n = self.weights, self.weights["state"].shape[1]
        both = np.stack([text.T, text.T[::-1]], 1)  # time, direction, text
        state = np.zeros((2, len(text), n), np.float32)
        found = np.empty((len(both), *state.shape), np.float32)
        for t, byte in enumerate(both):
            given = np.stack([w["input"][0][byte[0]], w["input"][1][byte[1]]])
            past = state @ w["state"]
            gates = _sigmoid(given[..., : 2 * n] + past[..., : 2 * n])
            stay, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(given[..., 2 * n :] + reset * past[..., 2 * n :])
            if keep is not None:
                keep.append((byte, state, past[..., 2 * n :], stay, reset, new))
            state = new + stay * (state - new)
            found[t] = state
        return np.concatenate([found[:, 0], found[::-1, 1]], -1)

    def log_probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(-1, keepdims=True))

    def gradients(self, text: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions that hold a byte."""
        w, n, steps = self.weights, self.weights["state"].shape[1], []
        states = self.states(text, steps)
        error = np.exp(self.log_probabilities(states))
        error[:, np.arange(len(text)), language] -= 1
        there = (text.T != _PAD)[..., None]
        error *= there / np.float32(max(there.sum(), 1))
        flat = error.reshape(-1, error.shape[-1])
        grads = {"out": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0), "state": np.zeros_like(w["state"]), "input": np.zeros_like(w["input"])}
        back = error @ w["out"].T
        onto = np.stack([back[..., :n], back[::-1, :, n:]], 1)
        carried = np.zeros_like(onto[0])
        for t in range(len(steps) - 1, -1, -1):
            byte, state, past, stay, reset, new = steps[t]
            total = onto[t] + carried
            d_new = total * (1 - stay) * (1 - new**2)
            d_stay = total * (state - new) * stay * (1 - stay)
            d_reset = d_new * past * reset * (1 - reset)
            inner = np.concatenate([d_stay, d_reset, d_new * reset], -1)
            grads["state"] += state.transpose(0, 2, 1) @ inner
            carried = total * stay + inner @ w["state"].transpose(0, 2, 1)
            given = np.concatenate([d_stay, d_reset, d_new], -1)
            for direction in (0, 1):
                np.add.at(grads["input"][direction], byte[direction], given[direction])
        return grads

    def train(self, text: np.ndarray, language: np.ndarray, steps: int = STEPS, batch: int = BATCH, rate: float = 0.02, seed: int = 0) -> ByteGRU:
        """Adam over random batches, with a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = draw.integers(0, len(text), batch)
            grads = self.gradients(text[some], language[some])
            norm = np.sqrt(sum((g**2).sum() for g in grads.values()))
            for k, g in grads.items():
                g = g / max(norm, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= np.float32(rate * (1 - step / (steps + 1))) * change.astype(np.float32)
        return self


def _stretches(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of a block's documents, padded at their ends, and the document of each."""
    counts = -(-np.diff(bounds) // STRETCH)
    row = np.repeat(np.arange(len(counts)), counts)
    start = bounds[row] + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = start[:, None] + np.arange(STRETCH)
    return np.where(at < bounds[row + 1][:, None], raw[np.minimum(at, max(len(raw) - 1, 0))] if len(raw) else 0, _PAD), row


def training_sample(docs: DataFrame, documents: int = DOCUMENTS, stretches: int = STRETCHES) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, stretches of text and their language numbers; docs has the columns id, text and lang."""
    known = docs.filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, documents / sizes[lang]))) if sizes else F.lit(None)
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 11) / F.lit(2.0**53)
    chosen = known.filter(draw < F.element_at(share, F.col("lang"))) if sizes else known.limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(0)):
                text, row = _stretches(b.raw, b.bounds)
                order = np.random.default_rng(len(b.raw)).permutation(len(row))
                order = order[np.argsort(row[order], kind="stable")]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                order = order[place < stretches]
                lang = batch.column(1)[b.rows.start : b.rows.stop].take(pa.array(row[order]))
                yield pa.RecordBatch.from_arrays([lang, pa.array([x.tobytes() for x in text[order].astype("<u2")], pa.binary())], ["lang", "stretch"])

    rows = chosen.select("text", "lang").mapInArrow(run, "lang string, stretch binary").collect()
    text = np.array([np.frombuffer(r.stretch, "<u2") for r in rows], np.int64).reshape(-1, STRETCH)
    number = {lang: i for i, lang in enumerate(languages)}
    return languages, text, np.array([number[r.lang] for r in rows], np.int64)


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> ByteGRU:
    """Learn the languages of the given rows from a bounded sample of them."""
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang"))
    languages, text, language = training_sample(own)
    model = ByteGRU.initial(languages)
    return model.train(text, language) if len(text) else model


def _has_letter(b, texts: pa.Array) -> np.ndarray:
    some = b.count(_ASCII_LETTER[b.raw]) > 0
    for i in np.flatnonzero(~some & (np.diff(b.bounds) > 0)):
        some[i] = any(map(str.isalpha, texts[b.rows.start + int(i)].as_py() or ""))
    return some


def identify_languages(docs: DataFrame, model: ByteGRU, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id, the likeliest language and its share of the pooled probability."""
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                text, row = _stretches(b.raw, b.bounds)
                pooled = np.zeros((len(b.bounds) - 1, max(len(model.languages), 1)))
                for at in range(0, len(row) if model.languages else 0, _AT_ONCE):
                    part = text[at : at + _AT_ONCE]
                    each = np.exp(model.log_probabilities(model.states(part))) * (part.T != _PAD)[..., None]
                    np.add.at(pooled, row[at : at + _AT_ONCE], each.sum(0))
                total = pooled.sum(1)
                known = _has_letter(b, batch.column(1)) & (total > 0)
                best = pooled.argmax(1)
                name = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
                score = np.where(known, pooled.max(1) / np.maximum(total, 1e-9), 0.0)
                ids = batch.column(0)[b.rows.start : b.rows.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(name, pa.string()), pa.array(np.clip(score, 0, 1))], ["id", "lang_pred", "score"])

    schema = f"id {own.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return own.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents; a third of them, by a checksum of the id, is kept from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
