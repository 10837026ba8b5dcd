"""Token files, hard negatives and tokenizer alignment against plain definitions.

All texts and vectors are made up for these tests.
"""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislerec.llm import tokenizer_alignment
from aislerec.llm.hard_negatives import mine_hard_negatives, packed_products
from aislerec.llm.token_files import default_tokenizer_path, read_token_files, write_token_files
from aislerec.llm.tokenizer_alignment import Aligner, align_tokenizers, compose, finish, fragment, rate_links

TEXTS = [
    "It's 12'3 o'clock, and I'LL go", "it's 12'3 o'clock,  and \n x  y ", "tail ", " ", "  ", "\n", None, "",
    "a\x0bb\x0cc\x1cd\x85e\xa0f g", "<|endoftext|> x<|endoftext|>y </s> <s>", "é İ ΑΣ Σ ́a", "x　y z᠎ q​b",
    "▁x a▁b", "Ok, ok. OK... (Ok) ok?! x2. 2x, ªº. ĥĤ: ß; ŉ’ K̇. H̱, ,. don’t. Don't! \x00, a\x00.", "日本語" * 3000, "one two " * 2000, "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string").repartition(3).cache()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_the_ids_of_whole_texts(spark, docs, scratch, by_word):
    from tokenizers import Tokenizer

    write_token_files(docs, f"{scratch}/tokens", end_id=2, by_word=by_word)
    found = {row.id: (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in read_token_files(spark, f"{scratch}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer_path()), 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (start, ids), text
        start += len(ids)
    assert sum(os.path.getsize(f"{scratch}/tokens/data/{name}") for name in os.listdir(f"{scratch}/tokens/data")
               if name.endswith(".ids")) == 2 * start


def test_token_files_of_odd_ids_and_of_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([(None, "b"), (1, "b"), (1, "a"), (1, "a")], "doc_id bigint, text string")
    write_token_files(rows, f"{scratch}/odd", end_id=2)
    found = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [row.id for row in found] == [None, 1, 1, 1] and [row.start for row in found] == [0, 2, 4, 6]
    write_token_files(rows.limit(0), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def mined(rows, anchors, positives=5, negatives=10):
    out = set()
    for i in anchors:
        label, vector = rows[i]
        score = {j: sum(x * y for x, y in zip(vector, other)) for j, (_, other) in rows.items() if len(other) == len(vector)}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if j != i and rows[j][0] == label][:positives]:
            hard = [j for j in order if rows[j][0] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(hard[:negatives], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.01, 0.3, 0.9]) for _ in range(6)], rng.randrange(3), i) for i in range(300)]
    rows += [(300 + i, [0.5] * 6, i % 3, 0) for i in range(60)]  # ties
    odd = [(400, None, 1, 0), (401, [math.nan] * 6, 1, 0), (402, [None] * 6, 1, 0), (403, [math.inf] * 6, 1, 0),
           (404, [0.5] * 6, None, 0), (None, [0.5] * 6, 1, 0), (405, [1.0, 2.0], 1, 0), (406, [2.0, 1.0], 1, 0),
           (407, [1.0, 1.0], 2, 0), (408, [], 1, 0), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, anchor int")
    found = mine_hard_negatives(table, F.col("vec_id") % 15 == 0)
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in [*rows, *odd[6:10]]}
    assert {tuple(row) for row in found.collect()} == mined(usable, [i for i in usable if i % 15 == 0])
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 40), st.integers(1, 9), st.integers(0, 28), st.integers(0, 2**32))
def test_packed_products_are_exact(rows, width, bits, seed):
    rng = np.random.default_rng(seed)
    a, b = (rng.integers(-(1 << bits), (1 << bits) + 1, (n, width)) for n in (3, rows))
    assert (packed_products(a, b) == a @ b.T).all()


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return Aligner(a.read(), b.read())


def plain_alignment(aligner, text):
    """(a ids, b ids, groups, linked pairs) of one text encoded as a whole."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spans = []
    for ids, table in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
        if b"".join(table[i] for i in ids) != f" {text}".encode():
            return [], [], "", []
    ends = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    within = lambda span, low, high: ",".join(str(i) for start, end, i in span if low <= start and end <= high)
    groups = ";".join(f"{within(spans[0], *x)}|{within(spans[1], *x)}" for x in zip([0, *ends], ends))
    links = [(i, j) for start, end, i in spans[0] for first, last, j in spans[1] if max(start, first) < min(end, last)]
    return a, b, groups, links


def test_alignment_equals_that_of_whole_texts(docs, aligner, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "CHUNK_CHARS", 500)  # so that some texts are cut into ranges
    monkeypatch.setattr(tokenizer_alignment, "FAN_IN", 3)
    short = docs.where("doc_id not in (13, 14)").union(docs.where("doc_id in (13, 14)").withColumn("text", F.substring("text", 1, 1700)))
    texts = {row.doc_id: row.text for row in short.collect()}
    plain = {i: plain_alignment(aligner, text) if text else ([], [], "", []) for i, text in texts.items()}
    aligned = align_tokenizers(short).cache()
    for row in aligned.collect():
        a, b, groups, links = plain[row.row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.row.id) == (len(a), len(b), groups, "other")
        assert {(x >> 32, x & 0xFFFFFFFF): n for x, n in zip(row.links, row.times)} == Counter(links)

    held, most = Counter(pair for x in plain.values() for pair in set(x[3])), defaultdict(int)
    for pair, n in held.items():
        most[pair[0]] = max(most[pair[0]], n)
    for row in rate_links(aligned).collect():
        links = plain[row.row.row.doc_id][3]
        assert row.count_sum == sum(held[x] for x in links)
        assert row.n_best == sum(held[x] == most[x[0]] for x in links)
    assert rate_links(align_tokenizers(docs.limit(0))).count() == 0


@settings(max_examples=60, deadline=None)
@given(text=st.text("ab \n.é日", max_size=40), cuts=st.lists(st.integers(0, 40), max_size=6), seed=st.randoms())
def test_fragments_compose_in_any_grouping(aligner, text, cuts, seed):
    text = " " + text
    at = [0, *sorted({x for x in cuts if 0 < x < len(text)}), len(text)]
    parts = [fragment(text[i:j], aligner) for i, j in zip(at, at[1:])]
    while len(parts) > 1:
        i = seed.randrange(len(parts) - 1)
        parts[i:i + 2] = [compose(parts[i:i + 2], aligner)]
    assert finish(parts[0], aligner).groups == finish(fragment(text, aligner), aligner).groups
