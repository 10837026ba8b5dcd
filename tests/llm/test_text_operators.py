"""The text operators on small tables against plain definitions.

All texts are made up for these tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislerec.llm import byte_bpe, chat_format, license_scan, quality_rules, web_archive
from aislerec.llm.decontamination import find_benchmark_passages
from aislerec.llm.language_model import score_texts
from aislerec.llm.near_duplicates import BAND_ROWS, BANDS, _describe, near_duplicates
from aislerec.llm.quality_classifier import score_quality
from aislerec.llm.quality_rules import apply_quality_rules, measures, repeated_words
from aislerec.llm.repeated_text import remove_repeated_text

SCHEMA = "doc_id bigint, text string, row string, n_words int"  # names that operators use too


def lower(text):
    """A-Z as a-z, all else unchanged."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("aeiouäé") + str(rng.randrange(300)) for _ in range(n)]


def texts():
    base, rng = words(120, 1), random.Random(5)
    out = [" ".join(base), " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 3, 4, 6, 9, 12):
        near = list(base)
        for at in rng.sample(range(len(near)), edits):
            near[at] = "changed"
        out.append(" ".join(near))
    out += [" ".join(words(80, s) + base[30:90] + words(40, s + 50)) for s in range(4)]
    out += [None, "", "  \n", "one two", "One  two", "x", "ab " * 400, "é" * 500, "\n".join(["same line"] * 40),
            " ".join(words(20_000, 9))]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "r", None) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[5], (None, "one two", None, 3)], SCHEMA).repartition(3).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(spark, docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(row.text))
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in near_duplicates(docs).where("id is not null").collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.id]), group[row.id]), row
        assert row.kept == (row.id == group[row.id])
    assert near_duplicates(empty(spark)).count() == 0


def test_sketches_that_agree_in_a_band_share_its_bucket():
    base = words(200, 1)
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(200)]
    (rows,) = _describe(5)([pa.record_batch({"id": range(200), "text": near})])
    buckets = np.array(rows["buckets"].to_pylist())
    bands = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, BANDS, BAND_ROWS)
    for one in range(0, 200, 20):
        assert ((bands == bands[one]).all(axis=2) == (buckets == buckets[one])).all()


def test_repeated_text_equals_all_windows(spark, docs):
    rows = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[i:i + 200] for t in rows for i in range(len(t) - 199))
    want = Counter()
    for text in rows:
        gone = set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        want[text, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    found = remove_repeated_text(docs, as_text=True).collect()
    assert Counter(((r.row.text or "").encode(), bytes(r.kept)) for r in found) == want
    assert all(r.kept_text == bytes(r.kept).decode("utf-8", "ignore") for r in found)
    assert remove_repeated_text(empty(spark)).count() == 0


def test_benchmark_passages_equal_all_windows(spark, docs):
    base = words(120, 1)
    items = [(1, " ".join(base[40:70])), (2, "One, TWO"), (3, None), (4, "..."), (5, "never there"), (1, "x"), (None, "x"),
             (None, "same line")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = [(i, w[j:j + 13]) for i, t in items for w in [split(t)] if w for j in range(max(1, len(w) - 12))]
    for row in find_benchmark_passages(docs, bench).collect():
        own, hits, found = split(row.row.text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hits.update(range(at, at + len(window)))
                    found.update({item} - {None})
        assert (row.n_words, set(row.hits), set(row["items"])) == (len(own), hits, found)
    assert find_benchmark_passages(docs, bench.limit(0)).where("size(hits) > 0").count() == 0
    assert find_benchmark_passages(empty(spark), bench).count() == 0


def test_quality_measures_and_verdict(docs):
    for row in docs.select("text", measures(F.col("text")).alias("m")).collect():
        text = row.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip()]
        seen, inside = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i:i + 3])] > 1:
                inside.update((i, i + 1, i + 2))
        assert tuple(row.m) == (len(w), sum(map(len, w)), sum(map(text.count, "#*$%&|<>")),
                                len(lines) - len(set(lines)), len(inside))
    kept = {r.row.doc_id: r.kept for r in apply_quality_rules(docs).collect()}
    assert kept[0] and kept[5] and not kept[14] and not kept[20] and not kept[22]


def test_repeated_words_of_texts_with_more_windows_than_packed_places(docs, monkeypatch):
    count = lambda: {r.doc_id: r.n for r in docs.select("doc_id", repeated_words(F.col("text")).alias("n")).collect()}
    want = count()
    monkeypatch.setattr(quality_rules, "PLACE_BITS", 4)
    assert count() == want and want[20] == 400 and want[22] == 80


def test_bpe_equals_plain_encoding_and_decodes(spark, docs):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    long = ["a" * 40_000 + " b", " " * 40_000 + "x", "<|endoftext|> it's 12  \n\n  ok é漢字 " * 3000]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(long)], "doc_id bigint, text string")
    rows = docs.select("doc_id", "text").where("doc_id is not null").union(more)
    want = {r.doc_id: r.text or "" for r in rows.collect()}
    for row in byte_bpe.decode(byte_bpe.encode(rows)).collect():
        text = want[row.row.row.doc_id]
        assert row.row.ids == plain.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_license_phrases_and_notices(spark):
    notice = next(iter(license_scan.NOTICES))
    rows = [(0, "Released UNDER the MIT-License. cc by/nc, cc by nc"), (1, notice.replace("person", "other person")),
            (2, "under the license mit"), (3, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    got = {r.row.doc_id: sorted((m.label, m.phrase, m.start) for m in r.matches) for r in found}
    assert got == {0: [("cc-by-nc", True, 5), ("cc-by-nc", True, 8), ("mit", True, 1)],
                   1: [("mit", False, 0)], 2: [], 3: []}


def test_best_branch_is_formatted_and_reads_back(spark):
    rows = [(1, 1, None, "user", "</s>[INST] \\ <|end|>\n<", 0.0), (1, 2, 1, "assistant", "low", 1.0),
            (1, 3, 1, "assistant", "<|high\\|>", 2.0), (1, 4, 3, None, None, None), (2, 7, 99, "user", "lost parent", 0.0),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (3, 3, 2, "user", "below it", 0.0)]
    rows += [(None, i, i - 1, "user", f"turn {i}", 0.0) for i in range(1, 12)]
    tree = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    found = {r.tree: r for r in chat_format.format_conversations(tree, score_col="score").collect()}
    assert set(found) == {None, 1, 2}
    assert chat_format.read_turns(found[None].formatted) == [("user", f"turn {i}") for i in range(1, 12)]
    assert chat_format.read_turns(found[1].formatted) == [
        ("user", "</s>[INST] \\ <|end|>\n<"), ("assistant", "<|high\\|>"), ("", "")]
    (span,) = found[1].loss
    assert chat_format.unescape(found[1].formatted[span.start:span.end]) == "<|high\\|>"


def test_archive_round_trip(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/\r\nx: y", "short"), (4, "u", None), (5, "u", "short"),
            (1, None, page)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id int, url string, html string"), f"{scratch}/warc")
    captures = web_archive.assemble_captures(web_archive.read_records(spark, f"{scratch}/warc")).collect()
    got = sorted((r.capture.response.kind, bytes(r.capture.response.payload).decode()) for r in captures)
    assert got == sorted([("response", page), ("response", page), ("revisit", ""), ("response", "short"), ("response", ""), ("response", "short")])
    assert all(r.capture.request and r.capture.metadata for r in captures)
    names = {r.capture.response.name: bytes(r.capture.metadata.payload).decode() for r in captures}
    (again,) = [r.capture for r in captures if r.capture.response.kind == "revisit"]
    assert len(names) == 6 and "capture-id: 1\r\n" in names[again.response.refers_to]
    assert bytes(again.metadata.payload).decode().endswith("refers-to-capture-id: 1")


def test_quality_scores_separate_held_out_texts(spark):
    rows = [(i, " ".join(words(60, i)) if i % 3 else "junk | " * 40 + str(i)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = {r.row.doc_id: r.score for r in score_quality(docs, labels, train_on=F.col("id") < 200).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[900] <= 1


def test_hidden_markov_model_beats_unigrams_on_held_out_texts(spark, docs):
    two = [" ".join((words if i % 2 else lambda n, s: [w[::-1] for w in words(n, s)])(80, i)) for i in range(120)]
    rows = spark.createDataFrame(list(enumerate(two)), "doc_id int, text string")
    found = score_texts(rows, train_on=F.col("doc_id") < 90).where("row.doc_id >= 90").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]
    assert score_texts(docs).where("score < 0 and n_known = n_tokens").count() == docs.count()
    assert score_texts(empty(spark)).count() == 0
