"""Columns with awkward names, buckets beyond one block, and hashes of regular texts.

All texts are made up for these tests.
"""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislerec.llm import byte_bpe, near_duplicates
from aislerec.llm.hashing import NOT_BLANK, Words, text_chunks
from aislerec.llm.license_scan import scan_licenses

ODD = ["_", "_id", "_kept", "a.b", "row", "id", "kept", "repeated", "key"]


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice(["river", "stone", "lamp", "orchard", "window", "garden"]) + str(rng.randrange(4000)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean, passage, item = " ".join(words(90, 1)), " ".join(words(60, 2)), " ".join(words(40, 3))
    texts = {1: clean, 2: clean, 3: None, 4: "too short", 5: " ".join(words(80, 4)) + " " + passage,
             6: " ".join(words(80, 5)) + " " + passage, 7: " ".join(words(60, 6)) + " " + item}
    docs = spark.createDataFrame([(i, text) for i, text in texts.items()], "doc_id bigint, text string")
    for name in ODD:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), F.col("doc_id")))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_pipeline_keeps_clean_documents_and_every_column(spark, corpus):
    folder, texts, passage = corpus
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {1, 5, 6}  # not the copy, the short ones and the one with a benchmark item
    assert rows[1].text == texts[1] and passage not in rows[5].text and passage not in rows[6].text
    for i, row in rows.items():
        assert all(row[name] == f"{name} of {i}" for name in ODD)
        assert row.n_tokens == len(row.token_ids) > 0


def test_text_operators_keep_every_column(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for found in (scan_licenses(docs), byte_bpe.encode(docs)):
        for row in found.collect():
            assert all(row.row[name] == f"{name} of {row.row.doc_id}" for name in ODD)


def test_two_letter_words_that_a_power_of_two_confuses_stay_apart():
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    ((_, data, offsets),) = text_chunks(pa.array([word, other, word]))
    one, two, same = Words(data, offsets, NOT_BLANK).hash
    assert one == same != two


def test_groups_are_the_same_in_blocks_of_any_size(spark, monkeypatch):
    base, rng = words(60, 7), random.Random(8)
    texts = []
    for i in range(60):  # a chain of near copies, some of which drift out of reach
        texts.append(" ".join(base))
        base = list(base)
        base[rng.randrange(60)] = f"changed{i}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    group = list(range(60))
    for _ in sets:
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert {r.id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))
