"""License phrases and sequence likelihoods against plain definitions.

All texts are made up for these tests.
"""

import itertools
import random
import re

import numpy as np

from aislerec.llm import language_model
from aislerec.llm.language_model import HiddenMarkovModel
from aislerec.llm.license_scan import scan_licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_license_phrases_equal_a_search_at_every_word(spark):
    rng = random.Random(3)
    pieces = [*PHRASES, *" ".join(PHRASES).split(), "Under THE mit", "licensé", "2.0", "cc-by-nc"]
    texts = [rng.choice([" ", "  ", ", ", "\n"]).join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(80)]
    texts += ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    for row in scan_licenses(docs).collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.row.doc_id] or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        want = sorted((label, at) for phrase, label in PHRASES.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert sorted((m.label, m.start) for m in row.matches if m.phrase) == want, text
    assert scan_licenses(docs.limit(0)).count() == 0


def test_likelihood_and_counts_equal_sums_over_all_state_paths():
    model = HiddenMarkovModel.fresh(seed=3)
    rng = np.random.default_rng(4)
    model.start, model.step = rng.dirichlet(np.ones(8)), rng.dirichlet(np.ones(8), 8)
    texts = [np.array(x, np.uint16) for x in ([5, 900, 5, 0], [17, 0], [0])]
    total = np.zeros(8 + 64 + language_model.CLASSES * 8)
    for text, found in zip(texts, model.log10_likelihood(texts)):
        paths = {}
        for path in itertools.product(range(8), repeat=len(text)):
            chance = model.start[path[0]] * np.prod([model.emit[c, s] for c, s in zip(text, path)])
            paths[path] = chance * np.prod([model.step[a, b] for a, b in zip(path, path[1:])])
        whole = sum(paths.values())
        assert np.isclose(found, np.log10(whole))
        for path, chance in paths.items():
            total[path[0]] += chance / whole
            for a, b in zip(path, path[1:]):
                total[8 + 8 * a + b] += chance / whole
            for c, s in zip(text, path):
                total[72 + 8 * int(c) + s] += chance / whole
    assert np.allclose(model.expected_counts(texts), total)
