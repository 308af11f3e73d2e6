"""Quality rules for texts: counted rules, then a classifier over hashed word and character n-grams.

The classifier is a logistic regression over hashed single words, word pairs and character
trigrams, fitted on labelled texts.  A second, one-dimensional fit on texts that the first one
did not see turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from rigflow.llm.texts import BLANKS, map_texts

#: Hash buckets of each of the three feature families.
BUCKETS = 1 << 16
#: Texts whose calibrated probability of good quality is below this are not kept.
KEEP_FROM = 0.3
#: Texts with fewer words, or with more than this percentage of words in repeated windows, fail outright.
FEWEST_WORDS = 10
MOST_REPEATED = 20
REPEAT_WINDOW = 5

FIT_STEPS = 120
CALIBRATION_SHARE = 5
#: Added to the number of features when their shares are taken, so that a few words alone prove little.
DAMPING = 3

_SYMBOLS = "#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_features(text: str) -> list[np.ndarray]:
    """Bucket numbers of the words, word pairs and character trigrams of a text, a family after another."""
    words = np.fromiter(map(crc32, text.encode().split()), np.uint64)
    pairs = (words[:-1] * _MIX + words[1:]) * _MIX
    signs = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    triples = (signs[:-2] | signs[1:-1] << np.uint64(21) | signs[2:] << np.uint64(42)) * _MIX
    families = (words * _MIX, pairs, triples)
    return [(codes >> np.uint64(48)).astype(np.int32) + k * BUCKETS for k, codes in enumerate(families)]


@dataclass
class QualityModel:
    """Feature weights and the calibration of their sum."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def raw_score(self, text: str) -> float:
        return self.bias + sum(float(self.weights[family].sum()) / (len(family) + DAMPING) for family in text_features(text))

    def probability(self, text: str) -> float:
        return _sigmoid(self.slope * self.raw_score(text) + self.offset)


def _sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def fit_quality_model(texts: list[str], labels: list[int], good_share: float | None = None) -> QualityModel:
    """Fit on labelled texts, holding every fifth one back to calibrate the probabilities.

    `good_share` is the share of good texts where the model will be used; without it, that of the given texts.
    A feature's value is its share of its family in the text.  Without texts of both classes the
    model gives every text the one class seen (good quality if none was).
    """
    if len(set(labels)) < 2:
        only = labels[0] if labels else 1
        return QualityModel(np.zeros(3 * BUCKETS), 0.0, 1.0, 6.0 if only else -6.0)
    held = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    if len({label for label, out in zip(labels, held) if out}) < 2 or len({label for label, out in zip(labels, held) if not out}) < 2:
        held[:] = False
    columns, values, rows, truth = [], [], [], []
    for text, label, out in zip(texts, labels, held):
        if out:
            continue
        for family in text_features(text):
            found, counts = np.unique(family, return_counts=True)
            columns.append(found)
            values.append((counts / (len(family) + DAMPING)).astype(np.float32))
            rows.append(np.full(len(found), len(truth), np.int32))
        truth.append(label)
    column, value, row, target = np.concatenate(columns), np.concatenate(values), np.concatenate(rows), np.array(truth)
    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
    weights, bias, seen, seen_bias = np.zeros(3 * BUCKETS), 0.0, np.full(3 * BUCKETS, 1e-12), 1e-12
    for _ in range(FIT_STEPS):
        score = bias + np.bincount(row, weights[column] * value, len(target))
        slope = (_sigmoid(score) - target) * balance / len(target)
        gradient = np.bincount(column, slope[row] * value, len(weights))
        seen += gradient**2
        seen_bias += slope.sum() ** 2
        weights -= 0.5 * gradient / np.sqrt(seen)
        bias -= 0.1 * slope.sum() / np.sqrt(seen_bias)
    model = QualityModel(weights.astype(np.float32), bias)
    check = held if held.any() else ~held
    model.slope, model.offset = _calibrate(
        np.array([model.raw_score(text) for text, use in zip(texts, check) if use]),
        np.array([label for label, use in zip(labels, check) if use]),
        good_share,
    )
    return model


def _calibrate(score: np.ndarray, label: np.ndarray, good_share: float | None) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to label frequencies (Newton steps, smoothed targets).

    Each class weighs as much as its share among the texts that the model will rate.
    """
    share = label.mean()
    wanted = share if good_share is None else min(max(good_share, 1e-6), 1 - 1e-6)
    weight = np.where(label == 1, wanted / share, (1 - wanted) / (1 - share))
    good, bad = label.sum(), len(label) - label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = score.std() or 1.0
    inputs = np.stack([(score - score.mean()) / spread, np.ones_like(score)], axis=1)
    factors = np.zeros(2)
    for _ in range(50):
        chance = _sigmoid(inputs @ factors)
        curvature = inputs.T @ (inputs * (weight * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        factors -= np.linalg.solve(curvature, inputs.T @ (weight * (chance - target)) + 1e-3 * factors)
    slope = factors[0] / spread
    return float(slope), float(factors[1] - slope * score.mean())


def count_rules(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, BLANKS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        windows = len(words) - REPEAT_WINDOW + 1
        group = codes[:windows]
        for k in range(1, REPEAT_WINDOW):
            group = np.unique(group * len(numbers) + codes[k : k + windows], return_inverse=True)[1]
        edges = np.zeros(len(words) + 1, np.int64)
        twice = np.flatnonzero(np.bincount(group)[group] > 1)
        np.add.at(edges, twice, 1)
        np.add.at(edges, twice + REPEAT_WINDOW, -1)
        repeated = int((np.cumsum(edges) > 0).sum())
    return len(words), word_chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated


def apply_quality_rules(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, rule outcome, calibrated probability and verdict for every text.

    Columns: the id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal
    to an earlier one), n_repeat_words (words in five-word windows that occur twice or more),
    base_failed, kept, quality (the probability).  A null or empty text has no words and fails.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        probability = shared.value.probability

        def rate(text: str) -> tuple:
            counts = count_rules(text)
            failed = counts[0] < FEWEST_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]
            quality = float(probability(text))
            return (*counts, failed, not failed and quality >= keep_from, quality)

        return rate

    return map_texts(
        documents, id_column, text_column, make,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double",
    )
