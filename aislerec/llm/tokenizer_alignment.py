"""How two tokenizers cut the same texts, aligned byte by byte.

The places where tokens of both end cut a text into groups.  Two tokens are
linked where their bytes overlap.

Both tokenizers begin a token at any blank after something other than white
space, so a text falls into words that are encoded and aligned apart, each
distinct word once.  A long text is cut into ranges of equal length, wherever
that falls.  A range gives a fragment: an open head up to its first such blank,
closed groups, and an open tail from its last.  Joining neighbours closes what
lies between them.  The order in which neighbours are joined doesn't matter, so
the fragments of a very long document are reduced as a tree over many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .schema import type_text
from .workspace import Workspace

#: Between anything but white space and a blank.  U+180E was white space once.
CUT = re.compile("(?<=[^\\s᠎])(?= )")
#: White space before a blank: the text has blanks at which no word begins.
WIDE = re.compile("[\\s᠎] ")
CHUNK_CHARS = 1 << 16
#: Fragments that one task joins.  Two levels reach beyond Spark's longest text.
FAN_IN = 256
#: Distinct words that a worker remembers.
KNOWN_WORDS = 1 << 17
#: Links that one block of documents holds, about.
BLOCK_LINKS = 1 << 20
_aligners: dict = {}


class Alignment(NamedTuple):
    """What is known of a stretch of text that begins and ends between groups."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: np.ndarray
    times: np.ndarray


NOTHING = Alignment(0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))


def _flat(lists: list, dtype=np.int64) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), dtype)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Aligns the tokens of a byte-level BPE (a) and a piece model (b)."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[x] for x in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([*map(len, table)]) for table in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Encode and align words that aren't known, each after a blank."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [word for word in set(words) if word not in self.known]
        a = [x.ids for x in self.a.encode_batch_fast([" " + word for word in new], add_special_tokens=False)]
        # The model adds no blank to an empty text, but a text may end with one
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(new, num_threads=1)]
        joined = lambda table, ids: b"".join(map(table.__getitem__, ids))
        text = " ".join(["", *new]).encode()
        if not text == joined(self.bytes_a, chain.from_iterable(a)) == joined(self.bytes_b, chain.from_iterable(b)):
            # Some word comes back changed from its tokens: it has no alignment
            same = [f" {word}".encode() == joined(self.bytes_a, x) == joined(self.bytes_b, y)
                    for word, x, y in zip(new, a, b)]
            self.known.update((word, None) for word, ok in zip(new, same) if not ok)
            new, a, b = ([x for x, ok in zip(xs, same) if ok] for xs in (new, a, b))
        if new:
            self.known.update(zip(new, self._meet(new, a, b)))

    def _meet(self, words: list[str], a: list, b: list):
        """The tokens of all words as two runs over the same bytes."""
        ids_a, ids_b = _flat(a), _flat(b)
        end_a, end_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        last = np.cumsum([len(word.encode()) + 1 for word in words])
        # Between two neighbouring token ends lies one link
        ends = np.union1d(end_a, end_b)
        links = ids_a[np.searchsorted(end_a, ends)] << 32 | ids_b[np.searchsorted(end_b, ends)]
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        # All tokens in writing order: by group, a before b, each after its mark
        group = np.concatenate([np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)])
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        first = np.diff(2 * group + side, prepend=-1) != 0
        marks = np.where(first, np.where(side, "|", ";"), ",").tolist()
        written = [f"{mark}{i}" for mark, i in zip(marks, np.concatenate([ids_a, ids_b])[order].tolist())]
        tokens = np.cumsum([len(x) + len(y) for x, y in zip(a, b)]).tolist()
        at_link = np.searchsorted(ends, last, "right").tolist()
        at_group = np.searchsorted(shared, last, "right").tolist()
        token = link = before = 0
        for x, y, next_token, next_link, groups in zip(a, b, tokens, at_link, at_group):
            yield len(x), len(y), groups - before, "".join(written[token:next_token])[1:], links[link:next_link].tobytes()
            token, link, before = next_token, next_link, groups

    def align(self, words: list[str]) -> Alignment | None:
        """Words that follow each other, each after a blank; None if any has no alignment."""
        try:
            found = [self.known[word] for word in words]
        except KeyError:
            self.learn(words)
            found = [self.known[word] for word in words]
        if not found:
            return NOTHING
        if None in found:
            return None
        n_a, n_b, n_groups, groups, links = zip(*found)
        links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), links, times.astype(np.int32))


def join(parts: list[Alignment | None]) -> Alignment | None:
    """One alignment for stretches that follow each other."""
    if any(part is None for part in parts):
        return None
    parts = [part for part in parts if part.n_groups]
    if len(parts) < 2:
        return parts[0] if parts else NOTHING
    links, at = np.unique(np.concatenate([part.links for part in parts]), return_inverse=True)
    times = np.bincount(at, np.concatenate([part.times for part in parts])).astype(np.int32)
    return Alignment(*(sum(part[i] for part in parts) for i in range(3)),
                     ";".join(part.groups for part in parts), links, times)


class Fragment(NamedTuple):
    """A range of a text: without a cut it is all ``head``, and ``tail`` is None."""

    head: str
    tail: str | None
    closed: Alignment | None


def fragment(text: str, aligner: Aligner) -> Fragment:
    head, *words = CUT.split(text)
    if not words:
        return Fragment(head, None, NOTHING)
    return Fragment(head, words[-1], aligner.align([word[1:] for word in words[:-1]]))


def compose(fragments: Iterable[Fragment], aligner: Aligner) -> Fragment:
    """The fragment of neighbouring ranges together."""
    head, opened, closed = None, [], []

    def close():
        nonlocal head
        text = "".join(opened)
        opened.clear()
        if head is None:
            head = text
        else:
            closed.append(aligner.align([text[1:]]))

    for part in fragments:
        if opened and CUT.search(opened[-1][-1:] + part.head[:1]):
            close()
        opened.append(part.head)
        if part.tail is not None:
            close()
            closed.append(part.closed)
            opened.append(part.tail)
    if head is None:
        return Fragment("".join(opened), None, NOTHING)
    return Fragment(head, "".join(opened), join(closed))


def finish(whole: Fragment, aligner: Aligner) -> Alignment | None:
    """The alignment of a text, which begins with a blank, from its fragment."""
    ends = [aligner.align([text[1:]]) for text in (whole.head, whole.tail) if text is not None]
    return join([ends[0], whole.closed, *ends[1:]])


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>, times array<int>"


def _columns(found: list[Alignment | None]) -> dict[str, pa.Array]:
    found = [x or NOTHING for x in found]
    offsets = pa.array(np.cumsum([0, *(len(x.links) for x in found)]), pa.int32())
    return {"n_a": pa.array([x.n_a for x in found], pa.int64()), "n_b": pa.array([x.n_b for x in found], pa.int64()),
            "n_groups": pa.array([x.n_groups for x in found], pa.int64()), "groups": pa.array([x.groups for x in found], pa.string()),
            "links": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([NOTHING.links, *(x.links for x in found)]))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([NOTHING.times, *(x.times for x in found)])))}


def _aligner(shared) -> Aligner:
    name, *models = shared.value
    if name not in _aligners:
        _aligners[name] = Aligner(*models)
    return _aligners[name]


def _align_texts(shared):
    def run(batches):
        aligner = _aligner(shared)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows = batch.slice(begin, 256)
                texts = rows.column("text").to_pylist()
                words = [[word[1:] for word in CUT.split(" " + text)] if WIDE.search(" " + text) else text.split(" ")
                         for text in texts]
                aligner.learn(chain.from_iterable(words))
                found = [aligner.align(x) if text else NOTHING for x, text in zip(words, texts)]
                yield pa.record_batch({"row": rows.column("row"), **_columns(found)})
    return run


def _fragments(shared):
    def run(batches):
        aligner = _aligner(shared)
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = fragment(text, aligner)
                yield pa.record_batch({
                    "at": batch.column("at").slice(i, 1), "head": pa.array([found.head]), "tail": pa.array([found.tail], pa.string()),
                    "matches": pa.array([found.closed is not None]), **_columns([found.closed])})
    return run


def _joined(shared, last: bool):
    """Compose the fragments of one group; at ``last`` finish the text."""
    def run(table: pa.Table) -> pa.Table:
        aligner = _aligner(shared)
        table = table.take(pc.sort_indices(pc.struct_field(table.column("at"), "i")))
        counts = zip(*(table.column(name).to_pylist() for name in ("n_a", "n_b", "n_groups", "groups")))
        lists = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(table.column("links"), table.column("times")))
        parts = [Fragment(head, tail, Alignment(*numbers, *links) if matches else None) for head, tail, matches, numbers, links in zip(
            *(table.column(name).to_pylist() for name in ("head", "tail", "matches")), counts, lists)]
        whole = compose(parts, aligner)
        at = table.column("at").slice(0, 1)
        if last:
            row = pc.struct_field(at, "row")
            return pa.table({"row": row, **_columns([finish(whole, aligner)])})
        return pa.table({"at": at, "head": [whole.head], "tail": pa.array([whole.tail], pa.string()),
                         "matches": [whole.closed is not None], **_columns([whole.closed])})
    return run


def align_tokenizers(docs: DataFrame, text_col: str = "text", byte_path: str | None = None,
                     piece_path: str | None = None) -> DataFrame:
    """Align the tokens of whole texts under two tokenizers.

    Tokenizer a is a byte-level BPE (a ``tokenizers`` file) that encodes a blank
    and the text.  Tokenizer b is a ``sentencepiece`` model that keeps texts as
    they are and adds the blank itself.  Neither adds special tokens, and their
    strings in a text are ordinary text.

    Returns for each input row ``row`` (its columns but the text), the token
    counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (ids as in
    ``a1,a2|b1;a3|b2,b3``) and the distinct ``links`` (the id of a times 2**32
    plus that of b) with how many ``times`` each occurs.  Null and empty texts,
    and texts that either tokenizer doesn't give back unchanged, have none.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path = byte_path or os.path.join(folder, "byte_bpe_50k.json")
    piece_path = piece_path or os.path.join(folder, "piece_bpe_32k.model")
    with open(byte_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((f"{byte_path}:{piece_path}", definition.read(), model.read()))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(F.struct(*others).alias("row") if others else F.lit(0).alias("row")).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    row_type = type_text(rows.schema["row"].dataType)
    long = F.length("text") > CHUNK_CHARS
    whole = rows.where(~long).mapInArrow(_align_texts(shared), f"row {row_type}, {ALIGNED}")

    count = F.ceil((F.length("text") + 1) / CHUNK_CHARS).cast("int")
    ranges = rows.where(long).withColumn("key", F.monotonically_increasing_id()).withColumn(
        "text", F.concat(F.lit(" "), "text")).select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("i"))
    ranges = ranges.select(F.struct("key", "i", F.when(F.col("i") == 0, F.col("row")).alias("row")).alias("at"),
                           F.substring("text", F.col("i") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)).alias("text"))
    parts = f"at struct<key:bigint,i:int,row:{row_type}>, head string, tail string, matches boolean, {ALIGNED}"
    parted = ranges.repartition("at.key", "at.i").mapInArrow(_fragments(shared), parts)
    runs = parted.groupBy("at.key", F.floor(F.col("at.i") / FAN_IN)).applyInArrow(_joined(shared, last=False), parts)
    joined = runs.groupBy("at.key").applyInArrow(_joined(shared, last=True), f"row {row_type}, {ALIGNED}")
    return whole.union(joined).withColumn("row", F.col("row.row"))


def _form_blocks(batches):
    """Put documents into numbered blocks, and after each block a row without a
    document: its distinct links and how many of its documents hold them."""
    from pyspark import TaskContext

    block, size, held = TaskContext.get().partitionId() << 32, 0, []

    def summary():
        links, documents = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({
            "block": pa.array([block]), "row": pa.nulls(1, row_type), "links": pa.array([links], pa.list_(pa.int64())),
            "times": pa.array([documents], pa.list_(pa.int32()))})

    for batch in batches:
        row_type = batch.schema.field("row").type
        for begin in range(0, len(batch), 64):
            rows = batch.slice(begin, 64)
            yield pa.record_batch({"block": pa.array([block] * len(rows)), **{name: rows.column(name) for name in ("row", "links", "times")}})
            held.append(rows.column("links").flatten().to_numpy())
            size += len(held[-1])
            if size > BLOCK_LINKS:
                yield summary()
                block, size, held = block + 1, 0, []
    if held:
        yield summary()


def _rate(docs: pa.Table, rated: pa.Table) -> pa.Table:
    """Look up the links of a block's documents and add up each document's."""
    rated = rated.sort_by("link")
    links, counts, best = (rated.column(name).to_numpy() for name in ("link", "documents", "best"))
    lists = docs.column("links").combine_chunks()
    at = np.searchsorted(links, lists.flatten().to_numpy())
    times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
    return pa.table({"row": docs.column("row"), "n_best": total(times * best[at] if len(links) else times),
                     "count_sum": total(times * counts[at] if len(links) else times)})


def rate_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each document are in the whole corpus.

    Takes ``links`` and ``times`` as ``align_tokenizers`` gives them.  A link's
    count is the number of rows that hold it.  Returns ``row`` (all other
    columns), ``n_best`` (links whose count is the highest of their first token)
    and ``count_sum`` (the counts of all links), both over every occurrence.

    Documents stay in blocks of bounded size.  Only the distinct links of a
    block are counted across the corpus and brought back to it.
    """
    work = Workspace(aligned.sparkSession, "tokenizer-links")
    others = F.struct(*[F.col(f"`{c}`") for c in aligned.columns if c not in ("links", "times")])
    rows = aligned.select(others.alias("row"), "links", "times")
    row_type = type_text(rows.schema["row"].dataType)
    blocks = work.keep(rows.mapInArrow(_form_blocks, f"block bigint, row {row_type}, links array<bigint>, times array<int>"))
    held = blocks.where("row is null").select("block", F.explode(F.arrays_zip("links", "times")).alias("x")).select(
        "block", F.col("x.links").alias("link"), F.col("x.times").alias("held"))
    counts = held.groupBy("link").agg(F.sum("held").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    rated = held.select(F.col("block").alias("of"), "link").join(
        counts.select("link", "documents", (F.col("documents") == highest).cast("int").alias("best")), "link")
    return blocks.where("row is not null").groupBy("block").cogroup(rated.groupBy("of")).applyInArrow(
        _rate, f"row {row_type}, n_best bigint, count_sum bigint")
