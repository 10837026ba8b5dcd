"""Token ids of a corpus as flat binary files that training code can map.

``write_token_files`` deals the documents out by ascending id.  Every task
encodes its range and writes two files: the ids of all its documents one after
another as unsigned little-endian integers (two bytes each where the vocabulary
allows it, else four), and the 64-bit offsets at which its documents begin and
the last one ends.  A table beside them lists the files in order.  The ids
before each file are the prefix sums of that table, so no task has to know how
much the others wrote::

    <path>/data/<name>.ids, <name>.offsets
    <path>/documents/      id, file, place in the file and token count (Parquet)
    <path>/files/          file, documents, tokens and ids before it (Parquet)

A repeated task writes files under new names, and only the files of the one
that succeeded are listed.
"""

from __future__ import annotations

import os
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .schema import type_text

#: Distinct words whose ids a worker remembers.
KNOWN_WORDS = 1 << 20
#: Marks that a tokenizer cuts from the letters before them.
PUNCTUATION = ".,!?;:)"
_tokenizers: dict = {}


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenizer(shared):
    name, definition = shared.value
    if name not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        _tokenizers[name] = Tokenizer.from_str(definition), {}
    return _tokenizers[name]


def _text_encoder(tokenizer, dtype):
    def encode(texts):
        for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, dtype).tobytes()
    return encode


def _bare(word: bytes) -> tuple[str, str]:
    """A word's letters in lower case and the punctuation after them.

    The two are encoded apart by tokenizers that lower-case and that cut between
    letters and punctuation.  Below U+0300 no character joins its neighbour, so
    lower-casing first changes nothing.
    """
    text = word.decode()
    if text.isascii() or max(text) < "\u0300":
        text = text.lower()
    core = text.rstrip(PUNCTUATION)
    return (core, text[len(core):]) if core[-1:].isalpha() else (text, "")


class _WordIds(dict):
    """The ids of words as bytes.  A distinct word is encoded when it is first asked for."""

    def __init__(self, tokenizer, dtype):
        self.encode, self.kind, self.cores = tokenizer.encode_batch_fast, dtype.char, {}

    def _of(self, text: str) -> bytes:
        ids = self.cores.get(text)
        if ids is None:
            (found,) = self.encode([text], add_special_tokens=False)
            ids = self.cores[text] = array(self.kind, found.ids).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        core, tail = _bare(word)
        ids = self[word] = self._of(core) + self._of(tail)
        return ids

    def clear(self) -> None:
        super().clear()
        self.cores.clear()


def _word_encoder(tokenizer, known, dtype):
    """Join the ids of a text's words."""
    words = known.setdefault(dtype.char, _WordIds(tokenizer, dtype))

    def encode(texts):
        for text in texts:
            if len(words) > KNOWN_WORDS:
                words.clear()
            yield b"".join(map(words.__getitem__, text.encode().split()))
    return encode


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or a local path."""
    return fs.FileSystem.from_uri(path)


def _map(path: str, dtype: str) -> np.ndarray:
    """A file's numbers, mapped into memory where its store is a mounted folder."""
    store, name = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r") if os.path.getsize(name) else np.zeros(0, dtype)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read(), dtype)


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None, end_id: int | None = None, by_word: bool = False) -> None:
    """Encode whole texts into binary files in a new folder ``path``.

    ``path`` lies in a store that all machines reach, as a URI or a mounted
    folder.  ``end_id`` follows each document's ids.  Null and empty texts have
    no other ids.  Documents come in ascending order of id, a null id first;
    equal ids are ordered by text.  An empty table gives no files.

    ``by_word`` suits tokenizers that lower-case, drop white space and cut
    between letters and punctuation: a text's ids are then those of its words,
    and each distinct word is encoded once.
    """
    source = tokenizer_path or default_tokenizer_path()
    with open(source, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((source, definition))
    folder = f"{path}/data"
    store, name = _open(folder)
    store.create_dir(name)

    def write(batches):
        tokenizer, known = _tokenizer(shared)
        top = max(tokenizer.get_vocab_size(), (end_id or 0) + 1)
        dtype = np.dtype("<u2" if top <= 1 << 16 else "<u4")
        encode = _word_encoder(tokenizer, known, dtype) if by_word else _text_encoder(tokenizer, dtype)
        end = b"" if end_id is None else np.array([end_id], dtype).tobytes()
        store, root = _open(folder)
        file, ids, offsets = None, None, [np.zeros(1, "<i8")]
        for batch in batches:
            for begin in range(0, len(batch), 64):
                rows = batch.slice(begin, 64)
                if file is None:
                    from pyspark import TaskContext

                    part = TaskContext.get().partitionId()
                    file = f"{part:08d}-{uuid.uuid4().hex}.{dtype.str[1:]}"
                    ids = store.open_output_stream(f"{root}/{file}.ids")
                sizes = []
                for found in encode([text or "" for text in rows.column("text").to_pylist()]):
                    ids.write(found + end)
                    sizes.append((len(found) + len(end)) // dtype.itemsize)
                first = sum(map(len, offsets)) - 1
                offsets.append((offsets[-1][-1] + np.cumsum(sizes)).astype("<i8"))
                yield pa.record_batch({
                    "id": rows.column("id"), "file": pa.array([file] * len(rows)),
                    "place": pa.array(np.arange(first, first + len(rows))), "n_tokens": pa.array(sizes, pa.int64())})
        if file is not None:
            ids.close()
            with store.open_output_stream(f"{root}/{file}.offsets") as out:
                out.write(np.concatenate(offsets).tobytes())

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    id_type = type_text(rows.schema["id"].dataType)
    ordered.mapInArrow(write, f"id {id_type}, file string, place bigint, n_tokens bigint").write.parquet(f"{path}/documents")

    # One row a file, in file order
    files = docs.sparkSession.read.parquet(f"{path}/documents").groupBy("file").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that ``write_token_files`` wrote.

    Returns ``id``, ``start`` (ids of all documents before it) and ``ids``, the
    document's own ids as unsigned 32-bit little-endian integers.
    """
    index = spark.read.parquet(f"{path}/documents").join(
        spark.read.parquet(f"{path}/files").select("file", "before"), "file")

    def read(batches):
        name, ids, offsets = None, None, None
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows, starts, found = batch.slice(begin, 256), [], []
                for file, place, before in zip(*(rows.column(c).to_pylist() for c in ("file", "place", "before"))):
                    if file != name:
                        name, offsets = file, _map(f"{path}/data/{file}.offsets", "<i8")
                        ids = _map(f"{path}/data/{file}.ids", "<" + file.rsplit(".", 1)[1])
                    starts.append(before + int(offsets[place]))
                    found.append(ids[offsets[place]:offsets[place + 1]].astype("<u4").tobytes())
                yield pa.record_batch({"id": rows.column("id"), "start": pa.array(starts, pa.int64()),
                                       "ids": pa.array(found, pa.binary())})

    id_type = type_text(index.schema["id"].dataType)
    return index.mapInArrow(read, f"id {id_type}, start bigint, ids binary")
