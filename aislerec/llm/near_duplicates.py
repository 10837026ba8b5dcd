"""Near-duplicate documents by fast similarity sketching.

1. Each text becomes its set of word shingles.  Texts with equal sets are one
   class, and only one member of a class goes on.
2. A set is sketched in rounds.  Each round throws every shingle into one of
   the sketch's coordinates, and a coordinate keeps the least hash of the
   first round that reached it.  From round ``COORDINATES`` on, a round throws
   all shingles into one given coordinate, so every coordinate is filled after
   at most twice as many rounds.  Two sketches agree in a share of coordinates
   that concentrates around the sets' Jaccard similarity.
3. ``BANDS`` bands of ``BAND_ROWS`` coordinates are bucket keys.  Sets that are
   0.75 similar share no bucket with a chance of 2 in a million.
4. Within a bucket each class first names two earlier classes, and the most
   often named ones are compared.  That joins nearly all of a dense group with
   a few comparisons a class.  Then every pair that shares a bucket but not a
   component is held against its sketches, in blocks of a bounded size, and
   those that can be similar enough are compared too.
   Comparisons always use the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import BASE, NOT_BLANK, Words, mix, shingle_hash, signed, text_chunks
from .schema import type_text
from .workspace import Workspace

BANDS = 48
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Sketches estimate a similarity with a deviation of at most 0.033; a pair
#: that lies more than five deviations under the threshold is not compared.
MARGIN = 0.165
#: Members of a bucket that one comparison block holds.
BLOCK = 2048


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each distinct shingle, sorted by text.

    A text of fewer than ``k`` words has one shingle, its whole sequence.
    """
    at, hashes = words.shingles(k)
    text = words.text[at]
    short = np.flatnonzero((words.count > 0) & (words.count < k))
    for n in np.unique(words.count[short]):
        those = short[words.count[short] == n]
        first = words.first[those]
        text = np.concatenate([text, those])
        hashes = np.concatenate([hashes, shingle_hash([words.hash[first + i] for i in range(n)])])
    apart = mix(hashes + text.astype(np.uint64) * np.uint64(BASE))
    _, kept = np.unique(apart, return_index=True)
    kept = kept[np.argsort(text[kept], kind="stable")]
    return text[kept], hashes[kept]


def sketches(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """A row of ``COORDINATES`` values for each text; rows of empty sets stay 0."""
    none = np.uint64(2**64 - 1)
    out = np.zeros((n_texts, COORDINATES), np.uint64)
    rows, text = np.unique(text, return_inverse=True)  # those still to fill
    filled = np.full((len(rows), COORDINATES), none)
    for turn in range(2 * COORDINATES):
        thrown = mix(hashes + np.uint64((turn + 1) * BASE % 2**64))
        if turn < COORDINATES:
            place = (((thrown >> np.uint64(40)) * np.uint64(COORDINATES)) >> np.uint64(24)).astype(np.int64)
        else:
            place = turn - COORDINATES
        least = np.full(filled.size, none)
        np.minimum.at(least, text * COORDINATES + place, mix(thrown) >> np.uint64(1))
        filled = np.where(filled == none, least.reshape(filled.shape), filled)
        waits = (filled == none).any(axis=1)
        out[rows[~waits]] = filled[~waits]
        if not waits.any():
            break
        going = waits[text]
        text, hashes = (np.cumsum(waits) - 1)[text[going]], hashes[going]
        rows, filled = rows[waits], filled[waits]
    return out


def _sets_of(batch: pa.RecordBatch, name: str, k: int) -> Iterator[tuple]:
    """(first row, distinct counts, set keys, texts, hashes) of runs of texts."""
    for row, data, offsets in text_chunks(batch.column(name)):
        words = Words(data, offsets, NOT_BLANK)
        text, hashes = shingle_sets(words, k)
        size = np.bincount(text, minlength=words.n_texts)
        ends = np.cumsum(size)
        sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        np.cumsum(mix(hashes), out=sums[1:, 0])
        np.cumsum(mix(hashes ^ np.uint64(BASE)), out=sums[1:, 1])
        sums = sums[ends] - sums[ends - size]
        yield row, size, sums, text, hashes


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a 2-D array as bytes."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _describe(k: int):
    """Rows to (id, size, set_key, buckets, sketch)."""
    def run(batches):
        for batch in batches:
            for row, size, sums, text, hashes in _sets_of(batch, "text", k):
                # Buckets are keyed by what the sketch keeps, so that it tells which ones a pair shares
                digests = mix(sketches(text, hashes, len(size))) >> np.uint64(56)
                bands = digests.reshape(len(size), BANDS, BAND_ROWS)
                keys = shingle_hash([np.ascontiguousarray(bands[:, :, i]) for i in range(BAND_ROWS)])
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                yield pa.record_batch({
                    "id": batch.column("id").slice(row, len(size)), "size": pa.array(size),
                    "set_key": _binary(sums),
                    "buckets": _lists(signed(keys.ravel()), np.full(len(size), BANDS)),
                    "sketch": _binary(digests.astype(np.uint8))})
    return run


def _full_sets(k: int):
    """Rows to (set_key, shingles)."""
    def run(batches):
        for batch in batches:
            for _, size, sums, _, hashes in _sets_of(batch, "text", k):
                yield pa.record_batch({"set_key": _binary(sums), "shingles": _lists(signed(hashes), size)})
    return run


def _name_earlier(batches):
    """Rows (bucket, node), sorted, to pairs of a node with the one before it
    and with the first of its bucket."""
    bucket = first = last = None
    for batch in batches:
        keys, nodes = (batch.column(i).to_numpy() for i in range(2))
        if not len(keys):
            continue
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        new[0] = keys[0] != bucket
        before = np.concatenate([[nodes[0] if last is None else last], nodes[:-1]])
        heads = np.concatenate([[nodes[0] if first is None else first], nodes[new]])[np.cumsum(new)]
        bucket, first, last = keys[-1], heads[-1], nodes[-1]
        a, b = np.concatenate([nodes[~new]] * 2), np.concatenate([before[~new], heads[~new]])
        yield pa.record_batch({"a": a, "b": b})


def _possible_pairs(frame, threshold: float):
    """Rows of one block to (row, rows of other components that may be similar).

    A pair counts in the first band that it shares a bucket in.
    """
    component, node, side = (frame[c].to_numpy() for c in ("component", "node", "side"))
    names, number, count = np.unique(component, return_inverse=True, return_counts=True)
    if len(names) < 2:
        return
    sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), COORDINATES)
    # The largest component's members are only asked about, and need not ask
    largest = number == np.argmax(count)
    earlier = frame["band"].iloc[0] * BAND_ROWS
    for i in np.flatnonzero(~largest):
        other = (component != component[i]) & (largest | (node < node[i]))
        if side.max() > 0:
            other &= side != side[i]
        other = np.flatnonzero(other)
        same = sketch[other] == sketch[i]
        near = same.mean(axis=1) >= threshold - MARGIN
        if earlier:
            near &= ~same[:, :earlier].reshape(len(other), earlier // BAND_ROWS, BAND_ROWS).all(axis=2).any(axis=1)
        if near.any():
            yield i, other[near]


def _by_block(batches, use):
    """``use`` of all rows of each block, from batches that are sorted by block."""
    import pandas as pd

    rest = None
    for batch in batches:
        frame = batch.to_pandas()
        rest = frame if rest is None else pd.concat([rest, frame])
        block = rest["block"].to_numpy()
        edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1)]
        for start, end in zip(edges, edges[1:]):
            yield use(rest.iloc[start:end])
        rest = rest.iloc[edges[-1]:]
    if rest is not None and len(rest):
        yield use(rest)


def _worth_comparing(threshold: float):
    """Of each block the rows that some other row may be linked to."""
    def involved(frame):
        rows = np.zeros(len(frame), bool)
        for i, others in _possible_pairs(frame, threshold):
            rows[i] = rows[others] = True
        return frame[rows]

    def run(batches):
        for frame in _by_block(batches, involved):
            if len(frame):
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)
    return run


def _links(threshold: float):
    """Rows of blocks with ``shingles`` to links between different components.

    One link to a component is enough for a node.
    """
    def links(frame):
        found = []
        component, node, sets = (frame[c].to_numpy() for c in ("component", "node", "shingles"))
        size = np.array([len(x) for x in sets])
        for i, other in _possible_pairs(frame, threshold):
            own, flat = np.sort(sets[i]), np.concatenate(sets[other])
            at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            both = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum(size[other]) - size[other])
            other = other[both >= threshold * (size[i] + size[other] - both)]
            _, one_each = np.unique(component[other], return_index=True)
            found += [(node[i], node[j]) for j in other[one_each]]
        return found

    def run(batches):
        for found in _by_block(batches, links):
            if found:
                yield pa.record_batch(dict(zip("ab", np.array(found, np.int64).T)))
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, threshold: float = 0.75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    Words end at ASCII white space and A-Z count as a-z.  Returns one row for
    each input row: ``id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (this is that id).

    Null and empty texts have no shingles and no links.  Rows that share an id
    count as separate texts; a null id is never a component's name unless all
    its ids are null, and a row with a null id isn't kept if another is.
    Other columns are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = type_text(texts.schema["id"].dataType)
    described = work.keep(texts.mapInArrow(
        _describe(shingle_words),
        f"id {id_type}, size bigint, set_key binary, buckets array<bigint>, sketch binary"))

    # One node for each distinct set of shingles
    classes = work.keep(described.where("size > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("buckets").alias("buckets"),
        F.first("sketch").alias("sketch")).withColumn("node", F.monotonically_increasing_id()))
    rows = work.keep(described.select("id", "size", "set_key"))
    work.drop(described)

    in_buckets = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = work.keep(in_buckets.repartition("bucket").sortWithinPartitions("bucket", "node")
                       .select("bucket", "node").mapInArrow(_name_earlier, "a bigint, b bigint")
                       .groupBy("a", "b").count())
    members = work.keep(shared.select(F.col("a").alias("node")).union(shared.select("b")).distinct())
    # Only members need their sketch and buckets again
    sketched = work.keep(classes.join(members, "node").select("node", "sketch", "buckets"))
    keys = work.keep(classes.select("node", "set_key", "id"))
    work.drop(classes)
    wanted = keys.join(members, "node")
    # Rows with the id of a wanted class include its text
    sets = work.keep(
        texts.join(wanted.select("id").distinct(), texts["id"].eqNullSafe(wanted["id"]), "left_semi")
        .select("text").mapInArrow(_full_sets(shingle_words), "set_key binary, shingles array<bigint>")
        .join(wanted.select("node", "set_key"), "set_key")
        .groupBy("node").agg(F.first("shingles").alias("shingles")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(left, "a").join(right, "b").where(
            both >= F.lit(threshold) * (F.size("x") + F.size("y") - both)).select("a", "b")

    likely = shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"),
                                     F.min_by("b", F.struct(-F.col("count"), "b")).alias("c"))
    likely = likely.select("a", F.explode(F.array_distinct(F.array("b", "c"))).alias("b"))
    found = connected_components(work.keep(confirmed(likely)), work)
    names = work.keep(members.join(found, "node", "left")
                      .select("node", F.coalesce("component", "node").alias("component")))

    # Pairs that share a bucket but not a component
    placed = (sketched.select("node", "sketch", F.posexplode("buckets").alias("band", "bucket"))
              .join(names, "node"))
    split = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.sum("n").alias("n"), F.max("n").alias("most"),
                                    F.max_by("component", F.struct("n", "component")).alias("largest"))
             .where("most < n").select("bucket", "n", "largest", F.ceil(F.col("most") / BLOCK).cast("int").alias("inner"),
                                       F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("outer")))
    # A bucket beyond one block becomes a grid.  Members of its largest component
    # only meet the others, so few stragglers cost few copies.
    part = lambda of: F.pmod(F.xxhash64("node"), F.col(of)).cast("int")
    each = lambda of, place: F.transform(F.sequence(F.lit(0), F.col(of) - 1), place)
    place = lambda side, *key: F.struct(F.xxhash64("bucket", *key).alias("block"), side.cast("int").alias("side"))
    with_largest = each("inner", lambda x: place(F.lit(1), F.lit("largest"), part("outer"), x))
    with_others = each("outer", lambda x: place(
        F.when(x == part("outer"), 0).when(part("outer") < x, 1).otherwise(2),
        F.lit("others"), F.least(part("outer"), x), F.greatest(part("outer"), x)))
    places = (F.when(F.col("n") <= BLOCK, F.array(place(F.lit(0))))
              .when(F.col("component") != F.col("largest"), F.concat(with_largest, with_others))
              .otherwise(each("outer", lambda x: place(F.lit(2), F.lit("largest"), x, part("inner")))))
    blocks = placed.join(split, "bucket").select(F.explode(places).alias("place"), "band", "node", "component", "sketch").select(
        "place.*", "band", "node", "component", "sketch")
    columns = ["block", "side", "band", "node", "component", "sketch"]
    worth = blocks.repartition("block").sortWithinPartitions("block").select(columns).mapInArrow(
        _worth_comparing(threshold), "block bigint, side int, band int, node bigint, component bigint, sketch binary")
    links = (work.keep(worth).join(sets, "node").select(*columns, "shingles")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(_links(threshold), "a bigint, b bigint"))
    name_of = lambda end: names.select(F.col("node").alias(end), F.col("component").alias(f"{end}_name"))
    edges = work.keep(links.join(name_of("a"), "a").join(name_of("b"), "b").select(
        F.col("a_name").alias("a"), F.col("b_name").alias("b")).distinct())
    merged = connected_components(edges, work).select(F.col("node").alias("component"), F.col("component").alias("into"))
    found = work.keep(names.join(merged, "component", "left")
                      .select("node", F.coalesce("into", "component").alias("component")))

    work.drop(sets, shared, sketched)

    named = keys.join(found, "node", "left")
    least = (named.where("component is not null").groupBy("component")
             .agg(F.min("id").alias("component_id")))
    named = (named.join(least, "component", "left")
             .select("set_key", F.coalesce("component_id", "id").alias("component_id")))
    result = rows.join(named, "set_key", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select("id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                         component.eqNullSafe(F.col("id")).alias("kept"))
