"""From raw documents to token ids: toxic texts go, one document of each group
of near duplicates stays, passages that an earlier document holds are cut,
sources are mixed to their weights, and what remains is encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.common import read_table
from basketry.llm.mixing import mixed_documents
from basketry.llm.simhash_dedup import without_near_duplicates
from basketry.llm.suffix_dedup import without_repeats
from basketry.llm.toxicity import without_toxic
from basketry.llm.word_bpe import encode
from basketry.session import fresh_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs, words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_repeats(docs, length=50)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs, weights=(5, 2, 1), most_epochs=3)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, and the next reads it."""
    folder = fresh_work_path(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
