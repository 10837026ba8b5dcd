"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words, and a window occurs in a
document only if all its shingles do.  So one shingle of each window is enough
to find every candidate: its rarest one over all documents, since the rarest
gives the fewest.  Where that shingle stands in a document tells where the
window must begin; it has to fit between the ends of the text there, and then
all its words are compared.

The benchmark is the query set and is taken in blocks of at most
``BLOCK_WORDS`` words.  Only one block at a time is in the driver or in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import ALPHANUMERIC, Words, shingle_hash, signed, text_chunks
from .schema import type_text

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WORDS = 1_000_000


class _Windows:
    """The windows of one block of items, as word hashes padded with zeros."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.named = np.array([x is not None for x in ids], bool)
        words, items = [], []
        for row, data, offsets in text_chunks(pa.array(texts, pa.string())):
            found = Words(data, offsets, ALPHANUMERIC)
            for item in np.flatnonzero(found.count):
                own = found.hash[found.first[item]:found.first[item + 1]]
                n = min(WINDOW_WORDS, len(own))
                windows = np.zeros((len(own) - n + 1, WINDOW_WORDS), np.uint64)
                windows[:, :n] = np.lib.stride_tricks.sliding_window_view(own, n)
                words.append(windows)
                items.append(np.full(len(windows), row + item))
        self.words = np.concatenate(words) if words else np.zeros((0, WINDOW_WORDS), np.uint64)
        self.item = np.concatenate(items) if items else np.zeros(0, np.int64)
        self.length = (self.words != 0).sum(axis=1)
        self.shingle_words = np.minimum(self.length, SHINGLE_WORDS)
        self.shingles = np.zeros((len(self.words), WINDOW_WORDS - SHINGLE_WORDS + 1), np.uint64)
        for k in range(1, SHINGLE_WORDS + 1):
            rows = np.flatnonzero(self.shingle_words == k)
            for at in range(self.shingles.shape[1]):
                fit = rows[self.length[rows] >= at + k]
                self.shingles[fit, at] = shingle_hash([self.words[fit, at + i] for i in range(k)])

    def sort_by_rarity(self, frequency: dict[int, int]) -> None:
        """Pick each window's rarest shingle, and index windows by it."""
        known = np.array(sorted(frequency), np.int64)
        counts = np.array([frequency[x] for x in known.tolist()], np.int64)
        of = np.zeros(self.shingles.shape, np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, signed(self.shingles)), len(known) - 1)
            of = np.where(known[at] == signed(self.shingles), counts[at], 0)
        of[self.shingles == 0] = np.iinfo(np.int64).max
        self.offset = of.argmin(axis=1)
        rarest = self.shingles[np.arange(len(of)), self.offset] if len(of) else np.zeros(0, np.uint64)
        # A shingle that no document holds has no place in the index
        order = np.argsort(rarest, kind="stable")
        self.order = order[of.min(axis=1)[order] > 0] if len(of) else order
        self.tokens, self.token_start = np.unique(rarest[self.order], return_index=True)
        self.token_end = np.append(self.token_start[1:], len(self.order))


def _blocks(items: DataFrame) -> Iterator[_Windows]:
    ids, texts, n = [], [], 0
    for item, text in items.where("text is not null").toLocalIterator():
        ids.append(item)
        texts.append(text)
        n += len(text) // 2 + 1  # no text has more words
        if n >= BLOCK_WORDS:
            yield _Windows(ids, texts)
            ids, texts, n = [], [], 0
    yield _Windows(ids, texts)


def _look_up(tokens: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``wanted`` that hold one of the sorted ``tokens``, and which."""
    if not len(tokens) or not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Most words fail this small table of low bits, which is faster than a search
    bits = np.zeros(1 << 20, bool)
    low = np.uint64((1 << 20) - 1)
    bits[(tokens & low).astype(np.int64)] = True
    maybe = np.flatnonzero(bits[(wanted & low).astype(np.int64)])
    at = np.minimum(np.searchsorted(tokens, wanted[maybe]), len(tokens) - 1)
    real = tokens[at] == wanted[maybe]
    return maybe[real], at[real]


def _count_shingles(tokens: np.ndarray, sizes: list[int]):
    """Rows (text) to how often each of ``tokens`` occurs in this task's texts."""
    def run(batches):
        counts = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC)
                for k in sizes:
                    _, at = _look_up(tokens, words.shingles(k)[1])
                    counts += np.bincount(at, minlength=len(tokens))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"token": signed(tokens[seen]), "n": counts[seen]})
    return run


def _find(shared, sizes: list[int], item_type: pa.DataType):
    """Rows (row, text) to (row, n_words, hits, items)."""
    def hits(words: Words, block: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """(number of the word where a window begins, window) of occurrences."""
        starts, windows = [], []
        for k in sizes:
            at, hashes = words.shingles(k)
            place, token = _look_up(block.tokens, hashes)
            many = block.token_end[token] - block.token_start[token]
            each = np.repeat(np.arange(len(place)), many)
            step = np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)
            window = block.order[block.token_start[token][each] + step]
            start = at[place][each] - block.offset[window]
            text = words.text[at[place]][each]
            fits = ((start >= words.first[text]) & (start + block.length[window] <= words.first[text + 1])
                    & (block.shingle_words[window] == k))
            start, window = start[fits], window[fits]
            for i in range(WINDOW_WORDS):
                longer = block.length[window] > i
                same = ~longer
                same[longer] = words.hash[start[longer] + i] == block.words[window[longer], i]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)

    def run(batches):
        block = shared.value
        ids = pa.array(block.ids, item_type)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC)
                n = words.n_texts
                start, window = hits(words, block)
                steps = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, start + block.length[window], -1)
                hit = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
                found = np.unique(words.text[start] * max(len(block.ids), 1) + block.item[window])
                owner, item = np.divmod(found, max(len(block.ids), 1))
                owner, item = owner[block.named[item]], item[block.named[item]]
                ends = lambda x: pa.array(np.concatenate([[0], np.cumsum(np.bincount(x, minlength=n))]).astype(np.int32))
                yield pa.record_batch({
                    "row": batch.column("row").slice(row, n), "n_words": words.count,
                    "hits": pa.ListArray.from_arrays(ends(words.text[hit]), pa.array(hit - words.first[words.text[hit]])),
                    "items": pa.ListArray.from_arrays(ends(owner), ids.take(pa.array(item)))})
    return run


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of documents that lie in a 13-word window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z.  An item of fewer than 13 words is one window.  Returns for each
    input row ``row`` (its columns), ``n_words``, ``hits`` (numbers of the hit
    words, from 0) and ``items`` (distinct ids of the items found).

    Null and empty texts have no words and no hits.  Items without words find
    nothing.  Words of items without an id are hits, but ``items`` can't name
    them.  Rows with the same item id are one item with several texts.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    result = docs.select(whole_row.alias("row"))
    texts = docs.select(F.col(text_col).alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    kind = items.schema["id"].dataType
    row_type = type_text(result.schema["row"].dataType)
    for number, block in enumerate(_blocks(items)):
        tokens = np.unique(block.shingles[block.shingles != 0])
        sizes = np.unique(block.shingle_words).tolist() or [SHINGLE_WORDS]
        counted = texts.mapInArrow(_count_shingles(tokens, sizes), "token bigint, n bigint")
        # One row for each distinct shingle of the block at most
        block.sort_by_rarity(dict(counted.groupBy("token").agg(F.sum("n")).toLocalIterator()))
        shared = spark.sparkContext.broadcast(block)
        before = result if number else result.withColumns(
            {"hits": F.array().cast("array<bigint>"), "items": F.array().cast(f"array<{kind.simpleString()}>")})
        packed = before.select(F.struct("row", "hits", "items").alias("row"), F.col("row")[text_col].alias("text"))
        found = packed.mapInArrow(
            _find(shared, sizes, to_arrow_type(kind)),
            f"row struct<row:{row_type},hits:array<bigint>,items:array<{kind.simpleString()}>>, "
            f"n_words bigint, hits array<bigint>, items array<{kind.simpleString()}>")
        result = found.select("row.row", "n_words", F.array_union("row.hits", "hits").alias("hits"),
                              F.array_union("row.items", "items").alias("items"))
    return result


def is_contaminated(n_words, n_hit):
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
