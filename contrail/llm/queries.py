"""Each corpus operator applied to the tables of a corpus folder.

Every function takes ``(spark, folder)`` and reads whole tables: ``documents``
(doc_id, text, lang), ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.class_model import fit_class_model, score_texts
from contrail.llm.contamination import find_contamination
from contrail.llm.curve_search import nearest_vectors
from contrail.llm.filter_audit import audit_filters
from contrail.llm.language_codes import fit_languages, identify_languages
from contrail.llm.licence_rules import find_licences
from contrail.llm.link_trust import judge_pages
from contrail.llm.piece_tokens import token_digests
from contrail.llm.quality_trees import fit_quality, score_quality
from contrail.llm.repeated_passages import repeat_digests
from contrail.llm.shared_search import search_documents
from contrail.llm.shingle_join import similar_documents
from contrail.llm.simhash_groups import simhash_groups
from contrail.llm.texts import read_table

PIECE_MODEL = "piece_bpe_32k.model"
#: Address rules of the crawl: host and start of the path.
ALLOWED, BLOCKED = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]
#: What benchmark_matches and filter_interactions return, as SQL over the same tables.
BENCHMARK_MATCHES_SQL = Path(__file__).with_name("shared_search.sql").read_text()
FILTER_INTERACTIONS_SQL = Path(__file__).with_name("filter_audit.sql").read_text()


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest other vectors of every hundredth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(4, 2)
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(3, 1)
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of their decoding."""
    return token_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up a notable part of it."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from all but a held-out tenth."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(10, 0)
    model, counts = fit_class_model(docs.where(~held_out))
    found = score_texts(docs, model, counts)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that an earlier document holds already."""
    return repeat_digests(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by address rules and by the trust of its host."""
    return judge_pages(read_table(spark, folder, "pages"), ALLOWED, BLOCKED)


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    return find_licences(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes per language, in every order of the filters."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share most of their word shingles, for every document."""
    return similar_documents(read_table(spark, folder, "documents"))
