"""From stored documents to packed training sequences, in five stages.

``run(spark, base)`` applies the stages in order. Each stage's result is stored as
Parquet in the shared folder and read back as the next one's documents, so a
lost executor repeats part of a stage and never the whole run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintive.llm import line_quality, mixing, near_duplicates, packing, secrets
from plaintive.session import materialize
from plaintive.sources.tables import read_table


def keep_content(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are mostly boilerplate lines."""
    judged = line_quality.judge_documents(docs, line_quality.fit_line_model(docs), out="_verdict")
    return judged.filter("_verdict.kept").drop("_verdict")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near-identical texts: the one with the least id.

    Documents without an id can't be told apart and stay. Different texts under one id are different documents.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    classes = near_duplicates.near_duplicate_classes(docs)
    gone = materialize(classes.filter("doc_id != class_id").select("doc_id", "text_hash").distinct(), "near-duplicates")
    return docs.select("*", text_hash).join(gone, ["doc_id", "text_hash"], "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and count the characters anew."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Store the documents so that sources follow each other in their target proportions, with their places."""
    return mixing.mix_documents(docs, out="position")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 4096 tokens, in the order of the mix."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), place_col="position")


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
