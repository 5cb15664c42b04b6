"""Document quality from an additive model whose parts can be read as tables.

The model adds up one lookup table per feature and one per chosen pair of features. The tables
are learnt by boosting shallow trees in turn, feature by feature, each step taking a small part
of what the others leave unexplained. Scoring finds each feature's bin and adds the table values.
Features describe a text's form only: lengths, repetition, letters, digits and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.llm.byte_text import Block, blocks, byte_set, per_text, word_line_counts
from epiwarehouse.llm.labelled import labelled_texts, one_per_document

UPPER = byte_set(bytes(range(65, 91)))
DIGIT = byte_set(b"0123456789")
PUNCTUATION = byte_set(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + b"{|}~")
STOPS = byte_set(b".!?")

FEATURES = (
    "words", "word_length", "symbols_per_word", "duplicate_line_share", "repeated_word_share",
    "distinct_word_share", "words_per_line", "upper_share", "digit_share", "punctuation_share",
    "stops_per_word", "wide_char_share",
)


def text_features(block: Block) -> np.ndarray:
    """One row per text and one column per name in ``FEATURES``; all zero for an empty text."""
    data, bounds = block
    counts = word_line_counts(block)
    words, lines = np.maximum(counts.words, 1), np.maximum(counts.lines, 1)
    chars = np.maximum(counts.word_chars, 1)
    return np.column_stack([
        np.log1p(counts.words),
        counts.word_chars / words,
        counts.symbols / words,
        counts.duplicate_lines / lines,
        counts.repeated_words / words,
        counts.distinct_words / words,
        counts.words / lines,
        per_text(UPPER[data], bounds) / chars,
        per_text(DIGIT[data], bounds) / chars,
        per_text(PUNCTUATION[data], bounds) / chars,
        per_text(STOPS[data], bounds) / words,
        per_text(data >= 0xC0, bounds) / chars,
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def feature_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The features of each text as an array."""
    for texts in batches:
        parts = [text_features(block) for block in blocks(texts)]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))
        yield pa.ListArray.from_arrays(
            np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel()
        )


@dataclass(frozen=True)
class BoostSettings:
    """How the tables are learnt: bins per feature and per side of a pair table, passes over all
    features and over the pairs, share taken per step, pairs kept, and the bound on rows."""

    bins: int = 48
    pair_bins: int = 8
    cycles: int = 120
    pair_cycles: int = 60
    rate: float = 0.1
    pairs: int = 5
    smoothing: float = 5.0
    max_rows: int = 20_000


@dataclass
class AdditiveModel:
    """An intercept, one table per feature and one per pair, over the bins cut at ``edges``."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.intercept)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, rows[:, column])]
        for (a, b), table in self.pairs.items():
            first = np.searchsorted(self.pair_edges[a], rows[:, a])
            total += table[first, np.searchsorted(self.pair_edges[b], rows[:, b])]
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -35, 35)))

    def score(self, text: Column) -> Column:
        """Probability between 0 and 1 that a text is of good quality."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                parts = [model.probabilities(text_features(block)) for block in blocks(texts)]
                yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return score(F.coalesce(text, F.lit("")))


def _steps(slope: np.ndarray, weight: np.ndarray, smoothing: float, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` over ordered bins: the fitted value of each bin.

    ``slope`` and ``weight`` are the bins' sums of residuals and of their weights.
    """
    total, mass = slope.sum(), weight.sum()
    value = total / (mass + smoothing)
    if depth == 0 or len(slope) < 2:
        return np.full(len(slope), value)
    left, left_mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_mass + smoothing) + (total - left) ** 2 / (
        mass - left_mass + smoothing
    )
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= total**2 / (mass + smoothing):
        return np.full(len(slope), value)
    return np.concatenate([
        _steps(slope[:cut], weight[:cut], smoothing, depth - 1),
        _steps(slope[cut:], weight[cut:], smoothing, depth - 1),
    ])


def _quarters(slope: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[np.ndarray, float]:
    """The best tree that cuts the first side of a pair table once and each half once across."""
    best, best_gain = np.zeros_like(slope), -1.0
    for cut in range(1, len(slope)):
        halves, gain = [], 0.0
        for part in (slice(None, cut), slice(cut, None)):
            across, mass = slope[part].sum(axis=0), weight[part].sum(axis=0)
            values = _steps(across, mass, smoothing, depth=1)
            gain += float((2 * values * across - values**2 * mass).sum())
            halves.append(np.broadcast_to(values, slope[part].shape))
        if gain > best_gain:
            best, best_gain = np.concatenate(halves), gain
    return best, best_gain


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def boost(rows: np.ndarray, labels: np.ndarray, s: BoostSettings) -> AdditiveModel:
    """Learns the tables from feature rows and 0/1 labels.

    Without rows, or with one kind of label only, the tables stay flat and the intercept alone
    gives the (smoothed) share of good texts.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [_cuts(c, s.bins) if len(rows) else np.zeros(0) for c in rows.T]
    model = AdditiveModel(
        float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges]
    )
    if len(np.unique(labels)) < 2:
        return model
    raw = np.full(len(rows), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-np.clip(raw, -35, 35)))
        return labels - chance, chance * (1 - chance)

    places = [np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)]
    for _ in range(s.cycles):
        for place, table in zip(places, model.tables, strict=True):
            slope, weight = residuals()
            step = s.rate * _steps(
                np.bincount(place, slope, len(table)), np.bincount(place, weight, len(table)),
                s.smoothing,
            )
            table += step
            raw += step[place]

    model.pair_edges = [_cuts(c, s.pair_bins) for c in rows.T]
    coarse = [np.searchsorted(e, c) for e, c in zip(model.pair_edges, rows.T, strict=True)]

    def pair_step(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        place = coarse[a] * shape[1] + coarse[b]
        sums = [np.bincount(place, v, shape[0] * shape[1]).reshape(shape) for v in residuals()]
        return _quarters(*sums, s.smoothing)

    gains = {pair: pair_step(*pair)[1] for pair in combinations(range(rows.shape[1]), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[: s.pairs]:
        model.pairs[pair] = np.zeros([len(model.pair_edges[i]) + 1 for i in pair])
    for _ in range(s.pair_cycles):
        for (a, b), table in model.pairs.items():
            step = s.rate * pair_step(a, b)[0]
            table += step
            raw += step[coarse[a], coarse[b]]
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    usable,
    settings: BoostSettings | None = None,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Learns the model from labelled documents whose id meets ``usable``.

    At most ``settings.max_rows`` documents are used; only their features (a dozen numbers each),
    never their texts, come to the driver.
    """
    settings = settings or BoostSettings()
    rows = labelled_texts(docs, labels, label_col, usable, settings.max_rows, id_col, text_col)
    rows = rows.select("place", "label", feature_row("text").alias("features"))
    found = one_per_document(rows).orderBy("place").toArrow()
    flat = found["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return boost(flat.reshape(-1, len(FEATURES)), found["label"].to_numpy(), settings)
