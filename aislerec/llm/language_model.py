"""A hidden Markov language model, trained by Baum-Welch on the whole corpus.

Latent states emit word classes, and a class emits its words by their counts:
P(text) = P(classes) * product of P(word | class).  The class sequence goes
through the scaled forward recursion, so its likelihood is exact.  Word counts
come from a table over all training texts.  The model size depends on states
and classes only; the word table grows with the corpus and stays distributed.

Each Baum-Welch round is one pass over the class sequences.  Tasks return
expected counts, which Spark sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, NOT_BLANK, Words, mix, signed, text_chunks
from .schema import type_text
from .workspace import Workspace

STATES = 8
CLASSES = 1024  # class 0 is the end of a text; a power of 2, as words end in their class
ROUNDS = 5
END = CLASSES  # stands for the end among words; its class is 0
#: So many of the most frequent words are broadcast; all others are joined.
FREQUENT_WORDS = 100_000
#: Tokens that one recursion takes at once, or one longer text.
BATCH_TOKENS = 1 << 19


def word_classes(words: Words) -> np.ndarray:
    """A word's class follows from its last two bytes and whether it is short."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    short = (words.end - words.start <= 3).astype(np.uint64)
    return 1 + mix(last + (before << np.uint64(8)) + (short << np.uint64(16))) % np.uint64(CLASSES - 1)


def _tokens(batches):
    """Rows (row, train, text) to (row, train, n_tokens, classes, words, times).

    A word is 54 bits of its hash above its class.
    """
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            words = Words(data, offsets, NOT_BLANK)
            n = words.n_texts
            ends = np.cumsum(words.count + 1)
            classes = np.zeros(ends[-1] if n else 0, np.uint16)
            own_class = word_classes(words)
            classes[np.arange(len(words.hash)) + words.text] = own_class
            text = np.concatenate([words.text, np.arange(n)])
            named = (words.hash & ~np.uint64(CLASSES - 1)) | own_class
            hashes = np.concatenate([named, np.full(n, END, np.uint64)])
            own = mix(hashes + text.astype(np.uint64) * np.uint64(BASE))
            _, first, times = np.unique(own, return_index=True, return_counts=True)
            order = np.argsort(text[first], kind="stable")
            first, times = first[order], times[order].astype(np.int32)
            lists = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=n))]).astype(np.int32))
            places = pa.py_buffer(np.concatenate([[0], ends * 2]).astype(np.int32))
            yield pa.record_batch({
                "row": batch.column("row").slice(row, n), "train": batch.column("train").slice(row, n),
                "n_tokens": words.count + 1,
                "classes": pa.Array.from_buffers(pa.binary(), n, [None, places, pa.py_buffer(classes.tobytes())]),
                "words": pa.ListArray.from_arrays(lists, pa.array(signed(hashes[first]))),
                "times": pa.ListArray.from_arrays(lists, pa.array(times))})


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # by state
    step: np.ndarray  # from state, to state
    emit: np.ndarray  # class, state

    @classmethod
    def fresh(cls, seed: int = 7) -> HiddenMarkovModel:
        """States that differ a little and tend to stay."""
        noise = np.random.default_rng(seed).uniform(0.5, 1.5, (CLASSES, STATES))
        return cls(np.full(STATES, 1 / STATES), 0.9 * np.eye(STATES) + 0.1 / STATES, noise / noise.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Expected counts, laid out as ``expected_counts`` returns them."""
        start, step, emit = np.split(counts, [STATES, STATES + STATES**2])
        start, step = start + 0.1, step.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(CLASSES, STATES) + 0.01
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def _forward(self, sequences: list[np.ndarray]):
        """Scaled forward recursion over many sequences, longest first.

        Tokens lie by step: those of step t from ``at[t]`` to ``at[t + 1]``.
        """
        length = np.array([len(x) for x in sequences])
        active = np.cumsum(np.bincount(length, minlength=length[0] + 1)[::-1])[::-1][1:]
        at = np.concatenate([[0], np.cumsum(active)])
        rank = np.repeat(np.arange(len(length)), length)
        step = np.arange(len(rank)) - np.repeat(np.cumsum(length) - length, length)
        classes = np.empty(len(rank), np.int64)
        classes[at[step] + rank] = np.concatenate(sequences)
        alpha = self.emit[classes]
        scale = np.empty(len(rank))
        before = None
        for t in range(len(active)):
            now = alpha[at[t]:at[t + 1]]
            now *= self.start if t == 0 else before[:len(now)] @ self.step
            total = now.sum(axis=1)
            now /= total[:, None]
            scale[at[t]:at[t + 1]] = total
            before = now
        return at, at[step] + rank, classes, alpha, scale

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        _, place, _, _, scale = self._forward(sequences)
        first = np.cumsum([0, *map(len, sequences)])[:-1]
        return np.add.reduceat(np.log10(scale[place]), first)

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        at, _, classes, alpha, scale = self._forward(sequences)
        steps = np.zeros((STATES, STATES))
        gamma = alpha.copy()
        beta = np.ones((0, STATES))
        for t in range(len(at) - 2, -1, -1):
            now = slice(at[t], at[t + 1])
            after = np.ones((at[t + 1] - at[t], STATES))
            if len(beta):
                after[:len(beta)] = beta @ self.step.T
                steps += alpha[now][:len(beta)].T @ beta
            gamma[now] *= after
            beta = after * self.emit[classes[now]] / scale[now, None]
        steps *= self.step
        emit = np.column_stack([np.bincount(classes, gamma[:, s], CLASSES) for s in range(STATES)])
        return np.concatenate([gamma[:at[1]].sum(axis=0), steps.ravel(), emit.ravel()])


def _in_runs(column: pa.Array):
    """(row numbers, class sequences) of runs of texts, longest first."""
    classes = [np.frombuffer(x, np.uint16) for x in column.to_pylist()]
    order = sorted(range(len(classes)), key=lambda i: -len(classes[i]))
    run, size = [], 0
    for i in order:
        run.append(i)
        size += len(classes[i])
        if size >= BATCH_TOKENS:
            yield run, [classes[j] for j in run]
            run, size = [], 0
    if run:
        yield run, [classes[j] for j in run]


def train(sequences: DataFrame, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``sequences`` (classes: 16-bit numbers)."""
    model = HiddenMarkovModel.fresh()
    for _ in range(rounds):
        def expect(batches, model=model):
            total = np.zeros(STATES + STATES**2 + CLASSES * STATES)
            for batch in batches:
                for _, run in _in_runs(batch.column("classes")):
                    total += model.expected_counts(run)
            yield pa.record_batch({"cell": np.arange(len(total), dtype=np.int32), "value": total})

        cells = (sequences.select("classes").mapInArrow(expect, "cell int, value double")
                 .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
        counts = np.zeros(STATES + STATES**2 + CLASSES * STATES)
        counts[cells["cell"]] = cells["value"]
        model = HiddenMarkovModel.from_counts(counts)
    return model


def score_texts(docs: DataFrame, text_col: str = "text", train_on: Column | None = None) -> DataFrame:
    """log10 probabilities of whole texts.

    Tokens are words between ASCII white space, A-Z as a-z, then one end.
    ``train_on`` is a condition on the input columns; its rows teach.  Returns
    for each input row ``row`` (its columns but the text), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a
    unigram model with add-one smoothing) and ``score`` (the hidden Markov
    model).

    Null and empty texts are an end alone.  Without any training row all words
    are unknown.  Repeated rows count as often as they occur.
    """
    work = Workspace(docs.sparkSession, "language-model")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    teaches = F.coalesce(train_on, F.lit(False)) if train_on is not None else F.lit(True)
    rows = docs.select(F.struct(*(others or [F.lit(0).alias("_")])).alias("row"), teaches.alias("train"), F.col(f"`{text_col}`").alias("text"))
    row_type = type_text(rows.schema["row"].dataType)
    texts = work.keep(rows.mapInArrow(
        _tokens, f"row {row_type}, train boolean, n_tokens bigint, classes binary, words array<bigint>, times array<int>")
        .withColumn("key", F.monotonically_increasing_id()))

    taught = texts.where("train")
    words = lambda frame: frame.select("key", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "key", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    counts = work.keep(words(taught).groupBy("word").agg(F.sum("times").alias("count")))
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    # Sums of log10(count + 1) by text
    frequent = F.broadcast(counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS))
    sums = [F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("log_counts"),
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known")]
    common = words(texts).join(frequent, "word").groupBy("key").agg(*sums)
    rare = (words(texts).join(frequent.select("word"), "word", "left_anti")
            .join(counts, "word", "left").groupBy("key").agg(*sums))
    by_text = work.keep(common.union(rare).groupBy("key").agg(
        F.sum("log_counts").alias("log_counts"), F.sum("n_known").alias("n_known")))

    model = train(taught)

    # P(word | class) is (count + 1) / (tokens + distinct words + 1) of the class
    spread = np.zeros(CLASSES)
    for number, size in (counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1))
                         .agg(F.sum("count") + F.count("*")).collect()):
        spread[number] = np.log10(size + 1)

    def score(batches):
        for batch in batches:
            total = np.zeros(len(batch))
            for run, classes in _in_runs(batch.column("classes")):
                total[run] = model.log10_likelihood(classes) - [spread[x].sum() for x in classes]
            yield pa.record_batch({"key": batch.column("key"), "row": batch.column("row"),
                                   "n_tokens": batch.column("n_tokens"), "classes_score": total})

    scored = texts.select("key", "row", "n_tokens", "classes").mapInArrow(
        score, f"key bigint, row {row_type}, n_tokens bigint, classes_score double")
    return scored.join(by_text, "key").select(
        "row", "n_tokens", F.col("n_known").cast("bigint").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (F.col("log_counts") + F.col("classes_score")).alias("score"))
