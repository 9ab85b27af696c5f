"""From raw documents to packed training sequences: language, quality, near duplicates, personal data, packing.

Each stage takes (spark, docs, folder of tables) and returns a table; all but the last return documents with their
columns unchanged. ``run`` stores every stage's result before the next one starts, so a restarted job or a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderrisk.llm import language, packing, personal_data, quality, simhash
from orderrisk.llm.corpus_queries import WORD_VOCABULARY, table, vocabulary
from orderrisk.llm.token_files import new_folder
from orderrisk.session import ensure_checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the byte network does not know."""
    return language.keep_known_languages(docs, language.fit_network(table(spark, folder, "documents")))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    return quality.keep_good_documents(docs, quality.fit_labeller(table(spark, folder, "documents"), table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redact_personal_data(docs, personal_data.SpanScorer(spark))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``; returns the packed pieces."""
    base, docs = new_folder(ensure_checkpoint_dir(spark), "corpus"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
