"""A quality classifier: boosted trees over statistics of whole texts.

Trees are grown on histograms: each statistic is cut into bins once, and a
split is chosen from sums of gradients by bin.  All trees have the same depth,
so the model is a few arrays, and scoring walks all texts of a batch down a
tree at once.  Training rows are a bounded sample that fits the driver; every
text is measured and scored on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, NOT_BLANK, Words, mix, text_chunks
from .schema import type_text
from .workspace import Workspace

#: Labelled rows that a fit takes at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, RATE = 80, 4, 48, 0.15
L2, MIN_ROWS = 1.0, 10

#: Shares of a text's bytes, by the characters counted.
BYTE_SHARES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&<>@=_{}[]\\^~",
    "bars": b"|", "exclamations": b"!?", "stops": b".,;:", "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = ["words", "word_bytes", "distinct_words", "distinct_triples", "same_as_before", "longest_word", *BYTE_SHARES]


def measure(words: Words, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; empty texts have zeros."""
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.count, 1)
    n = words.n_texts
    length = words.end - words.start
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, words.text, length)

    def distinct(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        own = mix(hashes + text.astype(np.uint64) * np.uint64(BASE))
        _, first = np.unique(own, return_index=True)
        return np.bincount(text[first], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1)

    at, triples = words.shingles(3)
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1]))
    columns = [np.log1p(words.count), np.bincount(words.text, length, n) / count, distinct(words.text, words.hash),
               distinct(words.text[at], triples), np.bincount(words.text[same], minlength=n) / count, longest]
    for characters in BYTE_SHARES.values():
        table = np.zeros(256, np.int64)
        table[list(characters)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])[offsets]
        columns.append(np.diff(sums) / size)
    return np.column_stack(columns).astype(np.float32)


def _measure_batches(batches):
    """Rows (row, text) to (row, statistics)."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            values = measure(Words(data, offsets, NOT_BLANK), data, offsets)
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch({"row": batch.column("row").slice(row, len(values)),
                                   "statistics": pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))})


@dataclass
class Trees:
    """Complete binary trees as arrays, node i having children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` have a row for each tree; a value over the
    threshold goes right.  ``leaf`` holds what each leaf adds to the log odds.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the log loss of labels 0 and 1.

    Without rows of both labels the model is one constant.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner = 2 ** DEPTH - 1
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    total = np.full(len(y), model.start)
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            cut = np.full(width, BINS)
            for f in range(x.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                           for w in (gradient, weight, None))
                g_all, h_all, n_all = g[:, -1:], h[:, -1:], n[:, -1:]
                gain = g**2 / (h + L2) + (g_all - g)**2 / (h_all - h + L2) - g_all**2 / (h_all + L2)
                gain[(n < MIN_ROWS) | (n_all - n < MIN_ROWS)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best + 1e-12)
                best[better], cut[better] = top[better], at[better]
                feature[first + better] = f
                threshold[first + better] = edges[f][at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node - first])
        at = node - inner
        leaf = RATE * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + L2)
        total += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(model.start, np.array(features), np.array(thresholds), np.array(leaves))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", train_on: Column | None = None,
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``row`` (the columns of each input row but the text) and ``score``, the
    probability that its text has label 1.

    ``labels`` has ``id_col`` and ``label_col``.  Learning uses the labels that
    ``train_on``, a condition on the id column ``id``, selects, and at most
    ``max_training_rows`` of them.  Only the text enters a score.  Null texts
    are empty and are scored too.  Null labels are ignored, and without labels
    of both kinds every score is the share of ones.
    """
    work = Workspace(docs.sparkSession, "quality-classifier")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*(others or [F.lit(0).alias("_")])).alias("row"), F.col(f"`{text_col}`").alias("text"))
    measured = work.keep(rows.mapInArrow(
        _measure_batches, f"row {type_text(rows.schema['row'].dataType)}, statistics array<float>"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label is not null").where(train_on if train_on is not None else F.lit(True))
    sample = (measured.select(F.col(f"row.{id_col}").alias("id"), "statistics").join(known, "id")
              .orderBy(F.xxhash64("id"), "id").limit(max_training_rows).select("statistics", "label").toPandas())
    x = np.array(sample["statistics"].tolist(), np.float64).reshape(-1, len(STATISTICS))
    model = fit(x, sample["label"].to_numpy(np.float64))

    def score(batches):
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().astype(np.float64)
            yield pa.record_batch({"row": batch.column("row"),
                                   "score": model.probability(values.reshape(-1, len(STATISTICS)))})

    return measured.mapInArrow(score, f"row {type_text(measured.schema['row'].dataType)}, score double")
