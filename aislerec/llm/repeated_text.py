"""Text that occurs twice anywhere in a corpus, by a depth-limited radix sort.

Every start in a text is a suffix, and only its first ``WINDOW`` bytes count.
Suffixes are sorted into groups by ever longer digits, and only groups that
still hold different text go on to the next pass:

1. ``ANCHOR`` bytes.  Neighbouring suffixes share the digit of their anchor,
   the place in their window whose ``ANCHOR`` bytes hash lowest.  Equal windows
   have equal anchors, so a run of suffixes takes part as one piece.
2. All but ``STEP - 1`` bytes of the window, for ``STEP`` suffixes as one piece.
3. The whole window, for single suffixes.  Groups of two or more are exactly
   the repeated windows.

In each pass pieces of equal text are one class and only one of them is
refined, so thousands of copies cost no more than two.  A class with several
pieces is repeated as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import RangeHash, mix, signed, text_chunks
from .schema import type_text
from .workspace import Workspace

WINDOW = 200
ANCHOR = 32
STEP = 16
#: Starts of a long text that are handled at once; places in such a part fit 24 bits.
PART = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:len(x) - rest], x[rest:])


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """(text, first start, starts, anchor's distance, digit, whole text) of the
    runs of suffixes that share an anchor."""
    none = np.uint64(2**64 - 1)
    ranges = RangeHash(data)
    anchor = ranges.windows(ANCHOR)
    lowest = _sliding_minimum((anchor & ~_PLACE) | np.arange(len(anchor), dtype=np.uint64),
                              WINDOW - ANCHOR + 1)
    # Windows lie within one text
    long = np.flatnonzero(np.diff(offsets) >= WINDOW)
    steps = np.zeros(len(lowest) + 1, np.int8)
    steps[offsets[long]] += 1
    steps[offsets[long + 1] - WINDOW + 1] -= 1
    lowest[np.cumsum(steps[:-1], dtype=np.int8) == 0] = none
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.concatenate([first[1:], [len(lowest)]]) - 1
    real = lowest[first] != none
    first, last = first[real], last[real]
    at = (lowest[first] & _PLACE).astype(np.int64)
    whole = mix(ranges(first, last + WINDOW) + (last - first).astype(np.uint64))
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], last - first + 1, at - first, anchor[at], whole


def _cut_into_pieces(batches):
    """Rows (key, text) to (key, place, digit, whole)."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            for begin in range(0, max(len(data), 1), PART):
                part = data[begin:begin + PART + WINDOW - 1] if len(offsets) == 2 else data
                if len(part) >= WINDOW:
                    bounds = np.array([0, len(part)]) if len(offsets) == 2 else offsets
                    text, start, width, distance, digit, whole = _pieces(part, bounds)
                    yield pa.record_batch({
                        "key": keys[row + text],
                        "place": ((start + begin) << 16) + (width << 8) + distance,
                        "digit": signed(digit), "whole": signed(whole)})
                if len(offsets) != 2:
                    break


def _split_contexts(batches):
    """Rows (context, text, place) to pieces of up to STEP suffixes each."""
    for batch in batches:
        place = batch.column("place").to_numpy()
        ids = batch.column("context").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            those = place[row:row + len(offsets) - 1]
            width, distance = (those >> 8) & 255, those & 255
            low, high = (distance - width + 1) // STEP, distance // STEP
            count = high - low + 1
            text = np.repeat(np.arange(len(those)), count)
            grid = low[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            # Starts count from the context's first; the anchor lies at ``distance``
            first = np.maximum(distance[text] - grid * STEP - STEP + 1, 0)
            last = np.minimum(distance[text] - grid * STEP, width[text] - 1)
            common = offsets[text] + distance[text] - grid * STEP
            ranges = RangeHash(data)
            shape = ((last - first) * STEP + distance[text] - grid * STEP - last).astype(np.uint64)
            yield pa.record_batch({
                "context": ids[row + text], "place": (first << 8) + last - first + 1,
                "digit": signed(ranges(common, common + WINDOW - STEP + 1)),
                "whole": signed(mix(ranges(offsets[text] + first, offsets[text] + last + WINDOW) + shape))})


def _single_suffixes(batches):
    """Rows (piece, text) to (suffix, whole), the number of a suffix being
    ``piece * STEP`` and its start."""
    for batch in batches:
        ids = batch.column("piece").to_numpy()
        for row, data, offsets in text_chunks(batch.column("text")):
            count = np.diff(offsets) - WINDOW + 1
            text = np.repeat(np.arange(len(count)), count)
            start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[text] + start
            yield pa.record_batch({"suffix": ids[row + text] * STEP + start,
                                   "whole": signed(RangeHash(data)(at, at + WINDOW))})


def _classes(pieces: DataFrame, of: str, work: Workspace) -> DataFrame:
    """Classes of equal pieces that repeat or share their digit with another:
    (digit, whole, n, one member, unlike: another class has the digit)."""
    classes = work.keep(pieces.groupBy("digit", "whole").agg(
        F.count("*").alias("n"), F.first(of).alias(of), F.first("place").alias("place")))
    groups = classes.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kept = work.keep(classes.join(groups, "digit", "left")
                     .withColumn("unlike", F.col("kinds").isNotNull()).drop("kinds")
                     .where("n > 1 or unlike").withColumn("piece", F.monotonically_increasing_id()))
    work.drop(classes)
    return kept


def _excerpt(start: Column, starts: Column) -> Column:
    return F.substring("text", start.cast("int") + 1, starts.cast("int") + WINDOW - 1)


def _remove(batches, texts: bool):
    """Rows (row, text, runs) to (row, kept, kept_text, spans, n_bytes)."""
    for batch in batches:
        runs = batch.column("runs")
        rows = batch.column("row")
        for row, data, offsets in text_chunks(batch.column("text")):
            n = len(offsets) - 1
            own = runs.slice(row, n)
            sizes = np.diff(np.asarray(own.offsets))
            flat = np.asarray(own.flatten())
            text = np.repeat(np.arange(n), own.value_lengths().fill_null(0).to_numpy()) if len(flat) else sizes[:0]
            first = offsets[text] + (flat >> 8)
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, first, 1)
            np.add.at(steps, first + (flat & 255) + WINDOW - 1, -1)
            gone = np.cumsum(steps[:-1]) > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            before = np.concatenate([[False], gone])
            now = np.concatenate([gone, [False]])
            begin = np.flatnonzero(now & (edge | ~before))
            end = np.flatnonzero(before & (edge | ~now))
            owner = np.searchsorted(offsets, begin, "right") - 1
            spans = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(begin - offsets[owner]), pa.array(end - offsets[owner])],
                                               ["start", "end"])
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(left),
                                                                pa.py_buffer(data[~gone].tobytes())])
            kept = kept.cast(pa.binary())
            yield pa.record_batch({"row": rows.slice(row, n), "kept": kept,
                                   "kept_text": pa.array([bytes(x.as_buffer()).decode("utf-8", "ignore") for x in kept]
                                                         if texts else [None] * n, pa.string()),
                                   "spans": pa.ListArray.from_arrays(pa.array(spans), pairs),
                                   "n_bytes": np.diff(offsets)})


def remove_repeated_text(docs: DataFrame, text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Take out every byte that lies in a 200-byte string that starts twice.

    The other occurrence may be in any row, the same one included, and may
    overlap.  All occurrences go, and all are judged on the input.  Returns
    for each input row ``row`` (its columns), ``kept`` (the remaining UTF-8
    bytes joined; a cut may fall inside a character), ``kept_text`` (with
    ``as_text``, the same without characters that were cut), ``spans`` (removed
    ranges of bytes, apart from each other) and ``n_bytes``.

    Null texts are empty.  Texts under 200 bytes stay whole.  Repeated rows
    are repeated text.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "repeated-text")
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(whole_row.alias("row"), F.xxhash64(whole_row).alias("key"))
    texts = keyed.select("key", F.col("row")[text_col].alias("text"))

    pieces = work.keep(texts.mapInArrow(_cut_into_pieces, "key bigint, place bigint, digit bigint, whole bigint"))
    classes = _classes(pieces, "key", work)

    # Unlike pieces of one anchor, each with the text around it
    unlike = classes.where("unlike").select("piece", "key", "place")
    start, starts = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255)
    contexts = work.keep(unlike.join(texts.select("key", F.col("text").cast("binary").alias("text")), "key")
                         .select(F.col("piece").alias("context"), "place", _excerpt(start, starts).alias("text")))
    parts = work.keep(contexts.mapInArrow(
        _split_contexts, "context bigint, place bigint, digit bigint, whole bigint"))
    part_classes = _classes(parts, "context", work)

    # Unlike parts, suffix by suffix
    single = (part_classes.where("unlike").select("piece", "context", F.col("place").alias("part"))
              .join(contexts.select("context", "text"), "context")
              .select("piece", _excerpt(F.shiftright("part", 8), F.col("part").bitwiseAND(255)).alias("text")))
    suffixes = work.keep(single.mapInArrow(_single_suffixes, "suffix bigint, whole bigint"))
    twice = suffixes.groupBy("whole").count().where("count > 1").select("whole")
    starts_of_part = (suffixes.join(twice, "whole")
                      .groupBy(F.floor(F.col("suffix") / STEP).alias("piece"))
                      .agg(F.collect_set(F.pmod("suffix", F.lit(STEP))).alias("starts")))

    # Back from suffixes to parts, to pieces and to texts, as runs of repeated
    # starts: 256 times the first start, and the number of starts
    part_runs = (part_classes.select("digit", "whole", "n", "piece").join(starts_of_part, "piece", "left")
                 .where("n > 1 or starts is not null").select("digit", "whole", "n", "starts"))
    first = F.shiftright("place", 8)
    runs = F.when(F.col("n") > 1, F.array("place")).otherwise(
        F.transform("starts", lambda s: (first + s) * 256 + 1))
    piece_runs = (parts.join(part_runs, ["digit", "whole"]).select(F.col("context").alias("piece"), runs.alias("runs"))
                  .groupBy("piece").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    class_runs = (classes.select("digit", "whole", "n", "piece").join(piece_runs, "piece", "left")
                  .where("n > 1 or runs is not null").select("digit", "whole", "n", "runs"))
    runs = F.when(F.col("n") > 1, F.array(starts)).otherwise(F.col("runs"))
    text_runs = work.keep(
        pieces.join(class_runs, ["digit", "whole"])
        .select("key", F.transform(runs, lambda r: start * 256 + r).alias("runs"))
        .groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    work.drop(pieces, classes, contexts, parts, part_classes, suffixes)

    result = keyed.join(text_runs, "key", "left").select(
        "row", F.col("row")[text_col].alias("text"), F.coalesce("runs", F.array().cast("array<bigint>")).alias("runs"))
    row_type = type_text(result.schema["row"].dataType)
    return result.mapInArrow(
        lambda batches: _remove(batches, as_text), f"row {row_type}, kept binary, kept_text string, spans array<struct<start:bigint,end:bigint>>, n_bytes bigint")
