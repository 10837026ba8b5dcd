"""Quality rules on whole texts, as a short-circuit cascade of SQL expressions.

A text is kept if no rule rejects it, so the rules may run in any order and
the cheapest order is the one that rejects most per unit of time first.  The
cascade times each rule on a sample of the input, counts what it rejects
there, and chains the rules by rejections per second.  A text that one rule
rejects is never shown to the next.  The sample decides the order only, never
a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 400
#: Bits for the place of a window that is packed with its hash.
PLACE_BITS = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def word_chars(text: Column) -> Column:
    return F.length(F.array_join(words(text), "")).cast("bigint")


def _count_of(text: Column, characters: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("bigint")


def symbol_count(text: Column) -> Column:
    return _count_of(text, SYMBOLS)


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(text: Column) -> Column:
    """Words inside windows of three words that the text has twice or more."""
    return _let(words(text), _repeated_words)


def _repeated_words(w: Column) -> Column:
    """Texts without equal windows, which are most, only pay for one hash set.

    In others windows are sorted by 40 bits of their hash above their place,
    which leaves few to sort by the whole hash.  Texts with more windows than
    such places can number have all of them sorted by the whole hash.
    """
    place_bits = PLACE_BITS

    def equal_neighbour(s: Column, value: Callable[[Column], Column]) -> Column:
        return F.filter(s, lambda x, i: (value(F.get(s, i + 1)) == value(x)) | (value(F.get(s, i - 1)) == value(x)))

    def hash_at(i: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))

    def maybe(s: Column) -> Column:
        few = equal_neighbour(s, lambda x: F.shiftright(x, place_bits))
        at = F.transform(few, lambda x: x.bitwiseAND((1 << place_bits) - 1).cast("int"))
        return F.sort_array(F.transform(at, lambda i: F.struct(hash_at(i).alias("hash"), i.alias("at"))))

    def every(h: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3))
    pack = lambda h: F.sort_array(F.transform(h, lambda x, i: F.shiftleft(
        F.shiftright(x, place_bits), place_bits).bitwiseOR(i.cast("bigint"))))
    twice = lambda s: F.sort_array(F.transform(equal_neighbour(s, lambda x: x["hash"]), lambda x: x["at"]))
    count = _let(F.transform(starts, hash_at), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        _let(F.when(F.size(h) <= 1 << place_bits, _let(pack(h), maybe)).otherwise(every(h)),
             lambda s: _let(twice(s), covered))))
    return F.coalesce(count, F.lit(0)).cast("bigint")


def measures(text: Column) -> Column:
    """All counts of a text in one struct, with its words split once."""
    return _let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words")))


def too_short(text: Column) -> Column:
    return word_count(text) < 50


def too_repetitive(text: Column) -> Column:
    return 100 * repeated_words(text) > 50 * word_count(text)


def too_many_symbols(text: Column) -> Column:
    """Over one symbol for ten other characters of words."""
    return 10 * symbol_count(text) > word_chars(text)


def shouting(text: Column) -> Column:
    """Over half of all characters of words are ASCII capitals or ``!``."""
    return 2 * _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ!") > word_chars(text)


def mostly_duplicate_lines(text: Column) -> Column:
    return _let(_lines(text), lambda x: 2 * F.size(F.array_distinct(x)) < F.size(x))


Rule = Callable[[Column], Column]

#: A rule maps a text column to whether it rejects the text.
RULES: dict[str, Rule] = {
    "too_short": too_short,
    "too_repetitive": too_repetitive,
    "too_many_symbols": too_many_symbols,
    "shouting": shouting,
    "mostly_duplicate_lines": mostly_duplicate_lines,
}


def order_by_rejection_per_cost(docs: DataFrame, text_col: str, rules: Mapping[str, Rule],
                                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, those first that reject most per second on a sample."""
    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows).persist()
    try:
        sample.count()
        value = {}
        for name, rule in rules.items():
            rejects = sample.agg(F.count_if(rule(F.col("text"))))
            rejects.first()  # compiles the rule, which is no part of its cost by row
            began = time.perf_counter()
            rejected = rejects.first()[0]
            value[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -value[name])


def apply_quality_rules(docs: DataFrame, text_col: str = "text",
                        rules: Mapping[str, Rule] = RULES, unless: str | None = None) -> DataFrame:
    """``row`` (the columns of each input row) and ``kept``: no rule rejects it.

    Rows whose column ``unless`` is true are rejected before any rule runs.

    Null and empty texts have no words, which ``too_short`` rejects.  Repeated
    rows get equal verdicts.
    """
    order = order_by_rejection_per_cost(docs, text_col, rules)
    rejected = F.lit(False)
    for name in reversed(order):
        rejected = F.when(F.coalesce(rules[name](F.col(f"row.{text_col}")), F.lit(False)), True).otherwise(rejected)
    if unless:
        rejected = F.when(F.col(f"row.{unless}"), True).otherwise(rejected)
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(whole_row.alias("row")).select("row", (~rejected).alias("kept"))
