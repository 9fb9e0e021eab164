"""Jobs that apply the text operators to the tables of one folder.

Each takes ``(spark, tables_dir)``, reads ``documents``, ``pages`` and ``benchmark``
there as a whole, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm import (
    decontamination,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    quality,
    simhash,
    source_divergence,
    substring_dedup,
    token_alignment,
    token_counts,
    warc,
)
from pricewell.sources.tables import table_path

CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the fourth quarter, so accuracy can be measured on texts that
    taught nothing.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document: named by a phrase, or worded like a template."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_scan.scan(docs).alias("found"))
    phrases, templates = F.col("found.phrase_labels"), F.col("found.template_labels")
    return found.select("doc_id", "found.n_words", F.col("found.n_phrases").alias("n_base"), "found.first_word",
                        "found.last_word", _joined(phrases).alias("base_labels"),
                        _joined(F.concat(phrases, templates)).alias("labels"), "found.score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", F.col("repeats.lines").alias("removed_lines"), F.col("repeats.words").alias("removed_words"), "text")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mixture with equal shares of all sources: a row per copy of a document."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and perplexity of every document, and whether it is worth keeping."""
    judged = quality.judge(_table(spark, tables_dir, "documents"), keep=["doc_id"]).select("doc_id", "quality.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "entropy")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it overflows a context of 2,048.

    The tokenizer file defaults to the word-end BPE vocabulary in folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_tokens = token_counts.token_count(spark, "text", path)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return (_table(spark, tables_dir, "documents").select("doc_id", size.alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "shared_lines")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items, and whether it is contaminated."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_passages(docs, _table(spark, tables_dir, "benchmark"))
    items = F.col("passages.items")
    return marked.select("doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "passages.contaminated")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document, and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives, made seekable and read back: what its record says."""
    pages, folder = _table(spark, tables_dir, "pages"), warc.archive_folder(spark)
    index = warc.normalise_archives(spark, warc.write_archives(pages, f"{folder}/whole"), f"{folder}/seekable")
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(index, f"{folder}/seekable").select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every two sources of a language are apart in their words, and each source's favourite terms."""
    return source_divergence.compare_sources(_table(spark, tables_dir, "documents"))


def tokens_across_tokenizers(spark: SparkSession, tables_dir: str, byte_level_path: str | None = None,
                             piece_path: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned, and how usual their links are in the corpus.

    The files default to a byte-level and a piece vocabulary in folder ``TOKENIZER_DIR``.
    """
    return token_alignment.align_tokens(
        _table(spark, tables_dir, "documents"),
        byte_level_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_words", "passages.n_removed",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
