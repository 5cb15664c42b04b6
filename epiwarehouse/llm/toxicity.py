"""Toxicity scores from a sparse linear model over hashed words, word stems, pairs and skip-grams.

The model is a logistic regression learnt online with FTRL-proximal: each coordinate has its own
learning rate, and the L1 term keeps every weight at exactly zero that has not earned its place.
What is left is a short list of weights, small enough to travel to every task, and scoring a text
is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwarehouse.llm.byte_text import (
    Block,
    beginning_hashes,
    blocks,
    byte_set,
    joined,
    owners,
    run_hashes,
    runs,
)
from epiwarehouse.llm.labelled import labelled_texts, one_per_document

# Letters: ASCII letters and every byte of a longer UTF-8 character.
LETTERS = byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Lengths in bytes of the word beginnings that stand for all inflected forms of a word.
STEMS = (4, 5, 6, 7, 8)

_SKIP = np.uint64(0xA24BAED4963EE407)
_STEM = np.uint64(0xD1B54A32D192ED03)


@dataclass(frozen=True)
class FtrlSettings:
    """How the model is learnt.

    ``alpha`` and ``beta`` set the per-coordinate learning rates, ``l1`` and ``l2`` the penalties,
    ``pair_value`` the value of a word pair where a word counts 1 (rare pairs would otherwise be
    learnt by heart), ``bits`` the size of the hashed feature space, ``epochs`` the passes over
    the training rows and ``max_rows`` the bound on those rows.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    pair_value: float = 0.2
    bits: int = 20
    epochs: int = 8
    max_rows: int = 20_000


def features(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a block and the text each belongs to, repeats included.

    A text's features are its words (lower case, letters only) and the beginnings of its longer
    words, which fill the lower half of the feature space, and its pairs of neighbouring words and
    of words with one between them, which share the upper half. Beginnings let a form of a word
    that no labelled text holds share the weight of those that some do.
    """
    data = LOWER[block.data]
    starts, ends = runs(LETTERS[data], block.bounds)
    _, owner = owners(starts, block.bounds)
    words = run_hashes(data, starts, ends)
    long = [np.flatnonzero(ends - starts > size) for size in STEMS]
    stems = [beginning_hashes(data, starts[at], size) for at, size in zip(long, STEMS, strict=True)]
    long, stems = np.concatenate(long), joined(np.concatenate(stems), _STEM)
    pair, skip = owner[:-1] == owner[1:], owner[:-2] == owner[2:]

    def places(hashes: np.ndarray, half: int) -> np.ndarray:
        return (hashes >> np.uint64(65 - bits)).astype(np.int32) + np.int32(half << (bits - 1))

    index = [
        places(words, 0),
        places(stems, 0),
        places(joined(words[:-1], words[1:])[pair], 1),
        places(joined(words[:-2] ^ _SKIP, words[2:])[skip], 1),
    ]
    del words, stems
    return np.concatenate(index, dtype=np.int64), np.concatenate(
        [owner, owner[long], owner[:-1][pair], owner[:-2][skip]]
    )


def _feature_lists(bits: int):
    """Turns ``place, label, text`` rows into ``place, label`` and the text's distinct features."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[np.ndarray] = []
            for block in blocks(batch.column("text")):
                index, owner = features(block, bits)
                keys = np.unique(owner << bits | index)
                cuts = np.searchsorted(keys, np.arange(1, block.texts) << bits)
                lists += np.split((keys & ((1 << bits) - 1)).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"),
                 pa.array(lists, type=pa.list_(pa.int32()))],
                names=["place", "label", "features"],
            )

    return extract


class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates over present or absent features.

    The last coordinate is the intercept, which pays no L1 penalty.
    """

    def __init__(self, settings: FtrlSettings):
        self.s = settings
        self.size = 1 << settings.bits
        self.sums = np.zeros(self.size + 1)
        self.squares = np.zeros(self.size + 1)

    def weights(self, index: np.ndarray) -> np.ndarray:
        s, z = self.s, self.sums[index]
        l1 = np.where(index == self.size, 0.0, s.l1)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0.0)
        return -shrunk / ((s.beta + np.sqrt(self.squares[index])) / s.alpha + s.l2)

    def values(self, index: np.ndarray) -> np.ndarray:
        pairs = (index >= self.size // 2) & (index < self.size)
        return np.where(pairs, self.s.pair_value, 1.0)

    def learn(self, index: np.ndarray, label: int) -> None:
        index = np.append(index, self.size)
        weights, values = self.weights(index), self.values(index)
        score = np.clip((weights * values).sum(), -35, 35)
        slope = (1 / (1 + np.exp(-score)) - label) * values
        before = self.squares[index]
        after = before + slope * slope
        self.sums[index] += slope - (np.sqrt(after) - np.sqrt(before)) / self.s.alpha * weights
        self.squares[index] = after


def _fit(settings: FtrlSettings):
    """Learns from all rows of one partition and yields the weights that are not zero."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = Ftrl(settings), []
        for batch in batches:
            flat = batch.column("features")
            rows += zip(
                batch.column("place").to_pylist(),
                batch.column("label").to_pylist(),
                np.split(flat.flatten().to_numpy(), np.cumsum(flat.value_lengths().to_numpy())[:-1]),
                strict=True,
            )
        rows.sort(key=lambda row: row[:2])
        for _ in range(settings.epochs):
            for _, label, index in rows:
                model.learn(index, label)
        every = np.arange(model.size + 1)
        weights = model.weights(every) * model.values(every)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"]
        )

    return fit


@dataclass(frozen=True)
class SparseModel:
    """Weights of the features that have one, in order of feature, and the intercept."""

    bits: int
    index: np.ndarray
    weight: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability between 0 and 1 that a text is toxic; one without words has the base rate."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << model.bits)
            table[model.index] = model.weight
            for texts in batches:
                parts = [model._block_scores(table, block) for block in blocks(texts)]
                yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return score(F.coalesce(text, F.lit("")))

    def _block_scores(self, table: np.ndarray, block: Block) -> np.ndarray:
        index, owner = features(block, self.bits)
        weighty = table[index] != 0
        keys = np.unique(owner[weighty] << self.bits | index[weighty])
        sums = np.bincount(
            keys >> self.bits, table[keys & ((1 << self.bits) - 1)], minlength=block.texts
        )
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -35, 35)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable,
    settings: FtrlSettings | None = None,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SparseModel:
    """Learns the model from labelled documents whose id meets ``usable``.

    At most ``settings.max_rows`` documents are used. Their features are extracted where the
    texts are; the online learner then runs over those bounded lists in one task. Without usable
    labels the model scores every text 0.5.
    """
    settings = settings or FtrlSettings()
    rows = labelled_texts(docs, labels, label_col, usable, settings.max_rows, id_col, text_col)
    lists = rows.mapInArrow(
        _feature_lists(settings.bits), "place bigint, label int, features array<int>"
    )
    learnt = one_per_document(lists).coalesce(1).mapInArrow(_fit(settings), "feature bigint, weight double")
    found = learnt.orderBy("feature").toArrow()
    index, weight = found["feature"].to_numpy(), found["weight"].to_numpy()
    inner = index < 1 << settings.bits
    return SparseModel(settings.bits, index[inner], weight[inner], float(weight[~inner].sum()))
