"""Byte-level BPE encoding and decoding with a given table of ranks.

BPE merges never leave a pre-token, so a text can be cut at any place where a
pre-token begins.  Long texts are cut into chunks that overlap, and all chunks
are split into pre-tokens at once, each from its own start.  A match of the
split pattern depends only on the text after its start: once a chunk and the
one before it begin a pre-token at the same place, they agree from there on.
The first such place in each overlap is a seam.  The text between two seams is
a piece, and pieces are encoded apart.  A text with an overlap without a seam
(a word longer than the overlap) is encoded in one piece.

Decoding looks up each id's bytes and joins them.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .schema import type_text

#: How text is split into pre-tokens, which are encoded apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
_encodings: dict = {}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: each token's bytes and rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(shared):
    if shared.value[0] not in _encodings:
        import tiktoken

        name, ranks, pattern = shared.value
        _encodings[name] = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _encodings[shared.value[0]]


def _encode(shared):
    """Rows (row, text) to (row, ids)."""
    def run(batches):
        encoding = _encoding(shared)
        for batch in batches:
            rows, texts = batch.column("row"), batch.column("text")
            for begin in range(0, len(batch), 256):
                ids = [encoding.encode_to_numpy(text or "", disallowed_special=())
                       for text in texts.slice(begin, 256).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.record_batch({"row": rows.slice(begin, 256),
                                       "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})
    return run


def _find_boundaries(pattern: str):
    """Rows (chunk, text) to (chunk, text, head, tail): where pre-tokens begin
    in the overlap with the chunk before and in that with the next one."""
    def run(batches):
        import regex

        # The same white space whatever library matches the pattern
        split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                # A match that touches the end might go on in the next chunk
                ends = [m.end() for m in split.finditer(text) if m.end() < len(text)]
                chunk = batch.column("chunk").slice(i, 1)
                yield pa.record_batch({
                    "chunk": chunk, "text": pa.array([text]),
                    "head": pa.array([[0, *(x for x in ends if x < OVERLAP_CHARS)]], pa.list_(pa.int32())),
                    "tail": pa.array([[x - CHUNK_CHARS for x in ends if x >= CHUNK_CHARS]], pa.list_(pa.int32()))})
    return run


def encode(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None,
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of whole texts, without special tokens.

    Returns for each input row ``row`` (its columns but the text) and ``ids``.
    Null and empty texts have no ids.  Strings that look like special tokens
    are ordinary text.  ``ranks_path`` is a file on the driver's machine.
    """
    path = ranks_path or default_ranks_path()
    shared = docs.sparkSession.sparkContext.broadcast((f"{path}:{hash(pattern)}", read_ranks(path), pattern))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*(others or [F.lit(0).alias("_")])).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    row_type = type_text(rows.schema["row"].dataType)
    long = F.length("text") > CHUNK_CHARS + OVERLAP_CHARS

    whole = rows.where(~long).mapInArrow(_encode(shared), f"row {row_type}, ids array<int>")

    count = F.ceil(F.length("text") / CHUNK_CHARS).cast("int")
    chunks = rows.where(long).withColumn("key", F.monotonically_increasing_id()).select(
        "row", "key", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("i"))
    chunks = chunks.select(
        F.struct("key", "i", F.when(F.col("i") == 0, F.col("row")).alias("row")).alias("chunk"),
        F.substring("text", F.col("i") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("text"))
    split = chunks.repartition("chunk").mapInArrow(
        _find_boundaries(pattern),
        f"chunk struct<key:bigint,i:int,row:{row_type}>, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("key").orderBy("i")
    seam = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    seams = split.select("chunk.*", "text", "head", "tail").withColumn(
        "begin", F.when(F.col("i") == 0, 0).otherwise(seam))
    seams = seams.withColumn("after", F.lead("begin").over(order)).withColumn(
        "joined", F.max(F.col("begin").isNull()).over(Window.partitionBy("key")))
    last = F.lead("i").over(order).isNull()
    end = F.when(last, F.length("text")).otherwise(
        F.when(F.col("joined"), CHUNK_CHARS).otherwise(CHUNK_CHARS + F.col("after")))
    begin = F.when(F.col("joined"), 0).otherwise(F.col("begin"))
    pieces = seams.select("key", "i", "row", "joined", "text", begin.alias("begin"), end.alias("end"))
    pieces = pieces.withColumn("text", F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin")))
    apart = pieces.groupBy("key", F.when(~F.col("joined"), F.col("i")).alias("part")).agg(
        F.min("i").alias("i"), F.first("row", ignorenulls=True).alias("row"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "text"))), lambda x: x["text"]), "").alias("text"))
    encoded = apart.select(F.struct("key", "i", "row").alias("row"), "text").mapInArrow(
        _encode(shared), f"row struct<key:bigint,i:int,row:{row_type}>, ids array<int>")
    stitched = encoded.groupBy("row.key").agg(
        F.first("row.row", ignorenulls=True).alias("row"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("row.i", "ids"))), lambda x: x["ids"])).alias("ids"))
    return whole.union(stitched.select("row", "ids"))


def decode(encoded: DataFrame, ids_col: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """The bytes that token ids stand for: ``row`` (all columns) and ``bytes``.

    Null and empty lists give no bytes.  An id outside the vocabulary fails.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    ordered = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in ordered] != list(range(len(ordered))):
        raise ValueError("the ranks must be the numbers from 0 without gaps")
    shared = encoded.sparkSession.sparkContext.broadcast((b"".join(ordered), np.array([0, *map(len, ordered)]).cumsum()))

    def run(batches):
        joined, ends = shared.value
        table = np.frombuffer(joined, np.uint8)
        for batch in batches:
            for begin in range(0, len(batch), 128):
                rows = batch.slice(begin, 128)
                lists = rows.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                size = ends[ids + 1] - ends[ids]
                after = np.cumsum(size)
                at = np.repeat(ends[ids] - (after - size), size) + np.arange(after[-1] if len(after) else 0)
                own = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
                offsets = np.concatenate([[0], after])[own].astype(np.int32)
                yield pa.record_batch({"row": rows.column("row"), "bytes": pa.Array.from_buffers(
                    pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(table[at].tobytes())])})

    whole_row = F.struct(*[F.col(f"`{c}`") for c in encoded.columns])
    packed = encoded.select(whole_row.alias("row"), F.col(ids_col).alias("ids"))
    return packed.mapInArrow(run, f"row {type_text(packed.schema['row'].dataType)}, bytes binary")
