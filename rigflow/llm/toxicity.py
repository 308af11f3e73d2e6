"""Toxicity of texts, from subword vectors averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelt or inflected
word that was never seen shares most of its vector with the word it comes from.  Word vectors are
averaged over passages of a few words, a linear softmax rates each passage, and a text is as toxic
as its worst passages: one insult counts as much in a long text as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets of n-gram vectors, their length, and the n-gram lengths (word borders count as a character).
BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAM_SIZES = (4, 5)
#: Words of a passage.
PASSAGE_WORDS = 12
#: How strongly the worst passages outweigh the others in a text's score.
FOCUS = 1.0

UPDATES = 560
BATCH_TEXTS = 64
STEP = 2.0
#: Gradients below this share of the largest one move their vectors less: an n-gram of a few texts proves little.
RARE = 0.03

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BORDER = np.uint64(32)


def passage_ngrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, weight and passage of every n-gram of a text.

    Words are runs of letters and digits in lower case.  The weights of a passage's n-grams add up
    to one: each word counts the same, and so does each n-gram within its word.
    """
    signs = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = (signs >= 128) | ((signs >= 97) & (signs <= 122)) | ((signs >= 48) & (signs <= 57))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    line = np.concatenate([[_BORDER], np.where(letter, signs, 32)[keep].astype(np.uint64), [_BORDER, _BORDER]])
    border = line == _BORDER
    word = np.cumsum(border) - 1
    buckets, words = [], []
    code = line
    for size in range(2, max(NGRAM_SIZES) + 1):
        code = code[:-1] * _MIX + line[size - 1 :]
        if size in NGRAM_SIZES:
            inside = word[size - 2 : len(word) - 1] == word[: len(code)]
            start = np.flatnonzero(inside)
            buckets.append(((code[start] * _MIX) >> np.uint64(46)).astype(np.int32))
            words.append(word[start])
    bucket, owner = np.concatenate(buckets), np.concatenate(words)
    if not len(bucket):
        return bucket, np.zeros(0, np.float32), owner.astype(np.int32)
    per_word = np.bincount(owner)
    passage = owner // PASSAGE_WORDS
    in_passage = np.bincount(np.flatnonzero(per_word) // PASSAGE_WORDS, minlength=passage.max() + 1)
    return bucket, (1 / (per_word[owner] * in_passage[passage])).astype(np.float32), passage.astype(np.int32)


@dataclass
class ToxicityModel:
    """Subword vectors and the softmax layer (one column per class: harmless, toxic)."""

    vectors: np.ndarray
    output: np.ndarray
    bias: float

    def __post_init__(self):
        # The softmax is linear in the averaged vectors, so each n-gram's share of the score is fixed.
        self.shares = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        bucket, weight, passage = passage_ngrams(text)
        if not len(bucket):
            return float(_sigmoid(self.bias))
        rated = self.bias + np.bincount(passage, self.shares[bucket] * weight)
        pull = np.exp(FOCUS * (rated - rated.max()))
        return float(_sigmoid((rated * pull).sum() / pull.sum()))


def _sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def fit_toxicity_model(texts: list[str], labels: list[int], seed: int = 1) -> ToxicityModel:
    """Fit vectors and softmax together on labelled texts (1: toxic), a batch of texts at a time.

    Without texts of both classes every text gets the one class seen (harmless if none was).
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.05, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros_like(vectors), output, 6.0 if labels and labels[0] else -6.0)
    order = random.permutation(len(texts))
    batches = [_batch([texts[k] for k in order[start : start + BATCH_TEXTS]]) for start in range(0, len(order), BATCH_TEXTS)]
    target = np.array(labels)[order]
    balance = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
    bias, seen, seen_output, seen_bias = -1.0, np.full(BUCKETS, 1e-16), np.full(DIMENSIONS, 1e-16), 1e-16
    epochs = -(-UPDATES // len(batches))
    for epoch in range(epochs):
        step = STEP * (1 - epoch / epochs)
        for number, (bucket, weight, passage, owner) in enumerate(batches):
            part = slice(number * BATCH_TEXTS, (number + 1) * BATCH_TEXTS)
            direction = output[:, 1] - output[:, 0]
            rated = bias + np.bincount(passage, (vectors @ direction)[bucket] * weight, len(owner))
            highest = np.maximum.reduceat(rated, np.flatnonzero(np.diff(owner, prepend=-1)))
            pull = np.exp(FOCUS * (rated - highest[owner]))
            pull /= np.bincount(owner, pull)[owner]
            slope = (_sigmoid(np.bincount(owner, rated * pull)) - target[part]) * balance[part]
            by_passage = slope[owner] * pull
            by_bucket = np.bincount(bucket, by_passage[passage] * weight, BUCKETS)
            by_output = by_bucket @ vectors
            seen += by_bucket**2
            seen_output += by_output**2
            seen_bias += by_passage.sum() ** 2
            vectors -= (step * by_bucket / np.sqrt(seen + RARE**2 * seen.max())).astype(np.float32)[:, None] * direction
            change = 0.1 * step * by_output / np.sqrt(seen_output)
            output[:, 1] -= change / 2
            output[:, 0] += change / 2
            bias -= step * by_passage.sum() / np.sqrt(seen_bias)
    return ToxicityModel(vectors, output, float(bias))


def _batch(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of several texts, with passages numbered across them and the text of each passage."""
    parts, owner, passages = [], [], 0
    for number, text in enumerate(texts):
        bucket, weight, passage = passage_ngrams(text)
        count = int(passage.max()) + 1 if len(passage) else 1
        parts.append((bucket, weight, passage + np.int32(passages)))
        owner.append(np.full(count, number))
        passages += count
    return *(np.concatenate(column) for column in zip(*parts)), np.concatenate(owner)


def toxicity_column(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(value or "") for value in texts], dtype="float64")

    return score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and `score` (0 to 1, higher: more likely toxic) of every text."""
    return documents.select(id_column, toxicity_column(documents.sparkSession, model, F.col(text_column)).alias("score"))
