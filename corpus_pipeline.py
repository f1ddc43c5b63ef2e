"""Raw documents to training tokens, one stage after the other.

Each stage takes (spark, docs, folder) and works on what its predecessor left;
``folder`` holds the other corpus tables. ``run`` applies them to ``documents``
and stores every stage's result, so a failed stage costs that stage alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.contamination import find_contamination
from contrail.llm.language_codes import fit_languages, keep_identified
from contrail.llm.piece_tokens import tokenize_texts
from contrail.llm.queries import PIECE_MODEL
from contrail.llm.repeated_passages import remove_repeats
from contrail.llm.simhash_groups import simhash_groups
from contrail.llm.texts import read_table
from contrail.operators.joins import broadcast_if_small
from contrail.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, or as likely in one language as in another.

    Languages are learned from the labels in ``lang``; documents without any label are
    an error, as none of them could be told apart.
    """
    model = fit_languages(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("No document has a language label in column lang to learn from")
    return keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A document delivered several times, with one id and one text, stays once. Different
    texts under one id stay, unless the id goes as a near duplicate.
    """
    copies = simhash_groups(docs).where("doc_id != component_id").select("doc_id")
    # Only these are compared by text. As they are few, the texts are not shuffled to find them.
    repeated = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint())
    once = docs.join(repeated, "doc_id", "left_anti").unionByName(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 50 bytes and more that an earlier document holds."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a notable part of benchmark passages."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their decoding."""
    return tokenize_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents that the stages keep."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
