"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run`` applies all stages to the documents table of a folder.  Each stage
takes what the one before it kept, from Parquet files in the shared folder, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerec.llm import byte_bpe
from aislerec.llm.decontamination import find_benchmark_passages, is_contaminated
from aislerec.llm.near_duplicates import near_duplicates
from aislerec.llm.quality_rules import apply_quality_rules
from aislerec.llm.repeated_text import remove_repeated_text
from aislerec.llm.workspace import Workspace


def _all_columns(docs: DataFrame, *but: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c not in but]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects; null and empty texts are too short."""
    return apply_quality_rules(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat an id and a text one stays.  Texts without words are
    near nothing and stay.
    """
    found = near_duplicates(docs).groupBy("id").agg(
        F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    # Packed, so that columns may have any names
    rows = docs.select(F.col("doc_id").alias("key"), F.col("text").alias("said"), F.struct(*_all_columns(docs)).alias("row"))
    judged = rows.join(found, rows["key"].eqNullSafe(found["id"])).where("kept")
    once = judged.where("repeated").dropDuplicates(["key", "said"])
    return judged.where("not repeated").union(once).select("row.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur twice; every document stays."""
    cut = remove_repeated_text(docs, as_text=True)
    text = F.when(F.size("spans") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return cut.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~is_contaminated(F.col("n_words"), F.size("hits"))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text as decoded from them.

    ``token_ids``, ``n_tokens`` and ``text`` take the place of input columns
    with these names.  A null text is empty.
    """
    others = _all_columns(docs, "text", "token_ids", "n_tokens")
    decoded = byte_bpe.decode(byte_bpe.encode(docs.select(*others, "text")))
    return decoded.select("row.row.*", F.col("bytes").cast("string").alias("text"),
                          F.col("row.ids").alias("token_ids"), F.size("row.ids").alias("n_tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
