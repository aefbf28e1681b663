"""Score texts for quality by the labels of their nearest labelled neighbours.

Texts become latent-semantic vectors: a truncated singular value decomposition of weighted term
frequencies.  Some terms describe how a text is written, in any language (pairs of neighbouring characters
by kind, repeated words, word lengths); the others are its words, by hash.  The labelled vectors are few and go to
every task, which computes the cosine of each text with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.shingles import text_chunks, word_hashes

SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
CHUNK_TEXTS = 512

_KINDS = 40
_PAIRS = _KINDS * _KINDS
_LENGTHS = 16
_STYLE = _PAIRS + _LENGTHS + 2
_WORD_BITS = 12
_WORD_WEIGHT = 0.5  # words are rare and would outweigh the style
TERMS = _STYLE + (1 << _WORD_BITS)


def _kinds() -> np.ndarray:
    """Kind of each byte: small, capital, digit, blank, line end, beyond ASCII, control, or one mark."""
    kinds = np.full(256, 6)
    for kind, codes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), range(128, 256))):
        kinds[list(codes)] = kind
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kinds[marks] = 7 + np.arange(len(marks))
    return kinds


_KIND = _kinds()
_WITHOUT_MARKS = np.where(_KIND >= 7, 32, np.arange(256)).astype(np.uint8)


def term_frequencies(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of the relative term frequencies, one row per text; style and words each have their own total."""
    texts = len(bounds) - 1
    counts = np.zeros((texts, TERMS), dtype=np.float32)
    style, vocabulary = counts[:, :_STYLE], counts[:, _STYLE:]
    if len(data) > 1:
        kind, owner = _KIND[data], np.repeat(np.arange(texts), np.diff(bounds))
        same = owner[1:] == owner[:-1]
        pairs = (owner[1:] * _PAIRS + kind[:-1] * _KINDS + kind[1:])[same]
        style[:, :_PAIRS] = np.bincount(pairs, minlength=texts * _PAIRS).reshape(texts, _PAIRS)
        words, first = word_hashes(data, bounds)
        speaker = np.repeat(np.arange(texts), np.diff(first))
        for gap in (1, 2):
            again = (words[gap:] == words[:-gap]) & (speaker[gap:] == speaker[:-gap])
            style[:, _STYLE - gap] = 4 * np.bincount(speaker[gap:][again], minlength=texts)
        per_word = np.diff(bounds) / np.maximum(np.diff(first), 1)
        style[np.arange(texts), _PAIRS + np.minimum(per_word, _LENGTHS - 1).astype(int)] += np.diff(first)
        said, first = word_hashes(_WITHOUT_MARKS[data], bounds)
        places = (np.repeat(np.arange(texts), np.diff(first)) << _WORD_BITS) + (said >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
        vocabulary[:] = np.bincount(places, minlength=vocabulary.size).reshape(vocabulary.shape)
    for part in (style, vocabulary):
        part /= np.maximum(part.sum(1, keepdims=True), 1)
    return np.sqrt(counts)


class _Rows:
    """Term frequencies of the labelled texts: only what is not zero is held, and a block of texts at a time is laid out in full."""

    def __init__(self, texts: list[tuple[bytes, bytes]]) -> None:
        self.texts = [(np.frombuffer(terms, dtype=np.uint16), np.frombuffer(shares, dtype=np.float16)) for terms, shares in texts]

    def rarity(self) -> np.ndarray:
        having = np.zeros(TERMS, dtype=np.int64)
        for terms, _ in self.texts:
            having[terms] += 1
        return (np.log((1 + len(self.texts)) / (1 + having)) + 1).astype(np.float32)

    def blocks(self) -> Iterator[np.ndarray]:
        for at in range(0, len(self.texts), CHUNK_TEXTS):
            part = self.texts[at:at + CHUNK_TEXTS]
            block = np.zeros((len(part), TERMS), dtype=np.float32)
            for row, (terms, shares) in zip(block, part):
                row[terms] = shares
            yield block


def main_axes(rows: _Rows, weights: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` right singular vectors of the weighted rows as columns, by subspace iteration; fewer where the rank is lower."""
    axes = np.random.default_rng(1).standard_normal((TERMS, count + 16)).astype(np.float32)
    for _ in range(8):
        turned = np.zeros_like(axes)
        for block in rows.blocks():
            block *= weights
            turned += block.T @ (block @ axes)
        axes, _ = np.linalg.qr(turned)
    square = np.zeros((axes.shape[1],) * 2, dtype=np.float32)
    for block in rows.blocks():
        seen = (block * weights) @ axes
        square += seen.T @ seen
    power, turned = np.linalg.eigh(square)
    return (axes @ turned[:, power > 1e-5 * power[-1]])[:, ::-1][:, :count]


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled vectors in latent space; ``prior`` scores texts that resemble none of them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, frequencies: np.ndarray) -> np.ndarray:
        latent = frequencies @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, frequencies: np.ndarray) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(frequencies), self.prior)
        cosines = self.project(frequencies) @ self.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** 8
        total = weights.sum(1)
        voted = (weights * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-9, np.clip(voted, 0, 1), self.prior)


def _frequency_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(0), CHUNK_TEXTS):
            found = term_frequencies(data, bounds).astype(np.float16)
            terms = [np.flatnonzero(r).astype(np.uint16) for r in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(row, len(found)), pa.array([t.tobytes() for t in terms], pa.binary()),
                 pa.array([r[t].tobytes() for r, t in zip(found, terms)], pa.binary())], names=["label", "terms", "shares"])


def fit_neighbours(labelled: DataFrame, text: str = "text", label: str = "label") -> NeighbourModel:
    """A model from labelled texts (label 0 or 1); at most ``SAMPLE`` rows are expected.

    Rows without a label are ignored.  Without any labelled row every text scores 0.5.
    """
    found = (labelled.where(F.col(label).isNotNull()).select(F.col(text), F.col(label).cast("double"))
             .mapInArrow(_frequency_rows, "label double, terms binary, shares binary").collect())
    if not found:
        return NeighbourModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    labels, rows = np.array([r["label"] for r in found]), _Rows([(r["terms"], r["shares"]) for r in found])
    rarity = rows.rarity()
    rarity[_STYLE:] *= _WORD_WEIGHT
    projection = rarity[:, None] * main_axes(rows, rarity, DIMENSIONS)
    model = NeighbourModel(projection, np.zeros((0, 1), np.float32), labels, float(labels.mean()))
    return NeighbourModel(projection, np.concatenate([model.project(block) for block in rows.blocks()]), labels, model.prior)


def _scores(batches: Iterator[pa.RecordBatch], model: NeighbourModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(0), CHUNK_TEXTS):
            scores = model.score(term_frequencies(data, bounds))
            kept = [c.slice(row, len(scores)) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores)], names=[*batch.schema.names[1:], "score"])


def score_texts(frame: DataFrame, model: NeighbourModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and its ``score`` (0 to 1; higher: label 1 is likelier).

    Null and empty texts get the share of label 1 among the labelled texts.
    """
    chosen = frame.select(F.col(text), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[1:])
    return chosen.mapInArrow(partial(_scores, model=model), f"{schema}, score double")


def score_column(model: NeighbourModel, text: str = "text") -> Column:
    """As :func:`score_texts`, as an expression: only the text and its score travel, not the rest of the row."""
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(term_frequencies(data, bounds)) for _, data, bounds in text_chunks(texts, CHUNK_TEXTS)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double")(F.col(text))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int = SAMPLE) -> DataFrame:
    """Texts and labels of ``most`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
