"""From raw documents to token ids: filter, deduplicate, protect, mix and encode a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm import bpe, mixing, near_dedup, quality_classifier, surrogates
from ticksmith.llm.queries import rank_path, surrogate_key
from ticksmith.llm.shared_store import new_folder


def _beside(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds columns, so that columns which ``docs`` has under these names stay as they are."""
    own = {name: f"__own_{name}" for name in added if name in docs.columns}
    return step(docs.withColumnsRenamed(own)).drop(*added).withColumnsRenamed(
        {aside: name for name, aside in own.items()}).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, finds bad."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _beside(docs, ("score", "predicted"),
                   lambda own: quality_classifier.classify(own, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Documents are told apart by doc_id: rows that share one stay or go together. Rows without stay.
    """
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def protect_privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    replaced = _beside(docs, ("n_entities",),
                       lambda own: surrogates.replace_personal_data(own, surrogate_key()))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return _beside(docs, ("size", "source_size", "target", "repeats", "taken"),
                   lambda own: mixing.mix(own).withColumn("__copy", copies))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), rank_path()).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [("quality_classifier", keep_good_quality), ("near_duplicates", drop_near_duplicates),
          ("personal_data", protect_privacy), ("source_mix", mix_sources), ("token_ids", encode_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder, each written before the next reads it."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
