"""Jobs over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import embedding_links, html_text, jaccard_join, licenses, line_dedup, packing, quality_rules, sentencepiece_codec, vector_search, warc
from panelkit.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is fit to keep."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.exists("failed_rules", lambda r: r.isin("length", "repeated_phrases"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed_rules"
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines every document loses because many documents repeat them."""
    clean = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return clean.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: 90 % of three-word shingles shared."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"), words=3, percent=90)


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 4,096 tokens."""
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), word_tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and list its records."""
    folder = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)
    return warc.read_index(spark, folder).select(
        F.col("id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under a SentencePiece model, the text that
    comes back from the ids, and whether the original library agrees."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(_table(spark, data_dir, "documents"), model, verify=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "parity",
    )


def whole_numbers(vector: str) -> Column:
    """The components in steps of 1/256, rounded down; null where they are not finite."""
    finite = lambda x: ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.transform(vector, lambda x: F.when(finite(x), F.floor(256 * x.cast("double")).cast("double")))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most like each fiftieth one, by the inner product of whole numbers."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every embedding belongs to, among those of its label."""
    linked = embedding_links.link_near_copies(_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")
