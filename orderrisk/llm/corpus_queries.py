"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.llm import bpe, exact_copies, hard_negatives, html_text, language, language_model, lexical_search, personal_data
from orderrisk.llm import packing, quality, search, simhash, token_files
from orderrisk.session import ensure_checkpoint_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Documents whose crc32(doc_id) leaves this remainder are never learned from, so they measure accuracy.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"), personal_data.SpanScorer(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector, over all vectors."""
    return search.top_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word."""
    return language_model.score_documents(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, folder, "documents")
    return quality.quality_report(docs, quality.fit_labeller(docs, table(spark, folder, "labels")))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; returns every sequence as read back from them."""
    path = token_files.new_folder(ensure_checkpoint_dir(spark), "token-shards")
    token_files.write_token_shards(table(spark, folder, "documents"), path, vocabulary(WORD_VOCABULARY), key=2024)
    return token_files.read_token_shards(spark, path).select(
        "place", "shard", (F.octet_length("ids") / token_files.ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_main_text(table(spark, folder, "pages"), html_text.train_page_model())
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the held-out quarter is never learned from."""
    docs = table(spark, folder, "documents")
    found = language.identify_languages(docs, language.fit_network(docs.where(f"not ({HELD_OUT})")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    path = vocabulary(BYTE_VOCABULARY)
    decoded = bpe.decode_ids(bpe.encode_texts(table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other but for white space, and which one of each group stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))


def hard_negative_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector moves on to the next label first."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def documents_for_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
