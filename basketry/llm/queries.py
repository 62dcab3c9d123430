"""The corpus jobs over a data folder: each applies one operator to a whole
table with production parameters and derives a compact result from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.backoff_scores import backoff_scores
from basketry.llm.common import read_table
from basketry.llm.cosine_links import vector_links
from basketry.llm.decontamination import find_benchmark
from basketry.llm.importance import importance_draw
from basketry.llm.manifest import folded, leaf_digest, merkle_proofs, proof_digest
from basketry.llm.mixing import mix_sources, with_times
from basketry.llm.neighbours import nearest
from basketry.llm.sharding import shard
from basketry.llm.simhash_dedup import near_duplicates
from basketry.llm.suffix_dedup import remove_repeats
from basketry.llm.token_counts import token_counts
from basketry.llm.toxicity import fit, toxicity
from basketry.llm.word_bpe import decode, encode


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is from the trigrams of all others."""
    return backoff_scores(read_table(spark, data_dir, "documents"), order=3)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings of one label nearly coincide, and which of each group to keep."""
    return vector_links(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels, by id, is held out to measure it."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal documents into 40 shards of equally many rows, equal texts together."""
    placed = shard(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1024 tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and give a digest of either."""
    path = _tokenizer("word_bpe_49k.json", tokenizers)
    decoded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over 4 words differs in at most 4 bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cutting strings of 50 bytes that an earlier document holds leaves of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=50).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources with weights 5, 2, 1 takes."""
    base, plan = mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most_epochs=3)
    return with_times(base, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat 10 words in a row of a benchmark item, and of which items."""
    docs, benchmark = (read_table(spark, data_dir, name).select(key, "text") for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = find_benchmark(docs, benchmark, words=10).select("row.doc_id", "found.n_words", "found.n_hit", "found.items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, the likelier the more their words resemble the benchmark's."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return importance_draw(docs, benchmark, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document's place in the dataset, and show that proofs expose changed texts.

    A fifth of the documents, by id, is checked with its text in lower case:
    these verify only if that changes nothing.
    """
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, "text").alias("leaf"), F.when(changed, leaf_digest(*fields, lower)).alias("other"))
    proofs = merkle_proofs(leaves, group="source", order="doc_id", fanout=16)
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("row.other", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
