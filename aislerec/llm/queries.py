"""The operators over whole tables of a folder, with one digest row a document.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from . import byte_bpe, chat_format, web_archive
from . import quality_rules as rules
from .decontamination import find_benchmark_passages, is_contaminated
from .language_model import score_texts
from .license_scan import scan_licenses
from .near_duplicates import near_duplicates
from .quality_classifier import score_quality
from .repeated_text import remove_repeated_text
from .schema import type_text
from .token_files import read_token_files, write_token_files
from .tokenizer_alignment import align_tokenizers, rate_links


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shingle count, near-duplicate group and whether it stays."""
    return near_duplicates(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without text that occurs twice."""
    cut = remove_repeated_text(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("row.doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_passages(_table(spark, root, "documents").select("doc_id", "text"),
                                    _table(spark, root, "benchmark"))
    n_hit = F.size("hits").cast("bigint")
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it.

    Two rules follow from the measures, which every row has, so the cascade
    only runs the others, and only where those two pass.
    """
    docs = _table(spark, root, "documents").select("doc_id", rules.measures(F.col("text")).alias("m"), "text")
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    others = {name: rule for name, rule in rules.RULES.items() if name not in ("too_short", "too_repetitive")}
    judged = rules.apply_quality_rules(docs.withColumn("base_failed", failed), rules=others, unless="base_failed")
    return judged.select("row.doc_id", "row.m.*", "row.base_failed", "kept")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and of their decoded bytes."""
    encoded = byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    decoded = byte_bpe.decode(encoded.select("row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                                             ids.alias("ids_sha256"), "ids"))
    return decoded.select("row.doc_id", "row.n_tokens", "row.ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of each document and where its licence phrases stand."""
    found = scan_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    score = F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0))
    return found.select("row.doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        score.alias("score"))


def _remainder(of: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(of).cast("string").cast("binary")) % divisor, F.lit(0))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of each document; a quarter of all ids never teach."""
    scored = score_quality(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"),
                           train_on=_remainder("id", 4) != 2)
    return scored.select("row.doc_id", (_remainder("row.doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each document under a unigram and a hidden Markov model; a seventh of all
    ids never teach."""
    held_out = _remainder("doc_id", 7) == 2
    scored = score_texts(_table(spark, root, "documents").select("doc_id", "text"), train_on=~held_out)
    return scored.select("row.doc_id", (_remainder("row.doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and read them back.

    A turn answers the one before it.  The digests come from the formatted
    text and its loss mask alone.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    replies = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    formatted = chat_format.format_conversations(
        replies.withColumn("parent", F.col("node") - 1), "conv_id")

    def read(batches):
        for batch in batches:
            rows = {name: [] for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                said = chat_format.read_turns(text)
                learned = "".join(chat_format.unescape(text[span["start"]:span["end"]]) for span in loss)
                rows["n_turns"].append(len(said))
                rows["turns_sha256"].append(_sha256("".join(f"{role}\n{words}\n" for role, words in said)))
                rows["loss_chars"].append(len(learned))
                rows["loss_sha256"].append(_sha256(learned))
                rows["formatted_chars"].append(len(text))
            yield pa.record_batch({"conv_id": batch.column("tree"), **{name: pa.array(x) for name, x in rows.items()}})

    return formatted.mapInArrow(read, f"conv_id {type_text(turns.schema['conv_id'].dataType)}, n_turns bigint, "
                                      "turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back and list the captures."""
    path = f"{run_folder(spark, 'web-archive')}/warc"
    web_archive.write_archive(_table(spark, root, "pages"), path)
    # Reading has taken the digest of every payload, so only metadata moves on
    records = web_archive.read_records(spark, path).withColumn(
        "payload", F.when(F.col("kind") == "metadata", F.col("payload")))
    captures = web_archive.assemble_captures(records)
    field = lambda name: F.regexp_extract(F.col("capture.metadata.payload").cast("string"), f"(?m)^{name}: (-?[0-9]+)", 1)
    number = lambda name: F.nullif(field(name), F.lit("")).cast("bigint")
    return captures.select(
        number("capture-id").alias("page_id"), number("payload-bytes").alias("payload_bytes"),
        F.when(F.col("capture.response.kind") == "response", F.col("capture.response.payload_sha256"))
        .otherwise(F.regexp_replace("capture.response.digest", "^sha256:", "")).alias("payload_digest"),
        F.col("capture.response.kind").alias("record_type"), number("refers-to-capture-id").alias("refers_to"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token files, read them back and list where each lies."""
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_token_files(_table(spark, root, "documents"), path, end_id=2, by_word=True)

    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def tokenizer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual their links are in the corpus."""
    aligned = align_tokenizers(_table(spark, root, "documents").select("doc_id", "text"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Every link but the last of a group ends with one token, the last with two
    rated = rate_links(aligned.select("row.doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
                                      groups.alias("groups_sha256"), "links", "times"))
    return rated.select("row.doc_id", "row.n_a", "row.n_b", "row.n_groups", "row.n_links", "n_best", "count_sum",
                        "row.groups_sha256")
