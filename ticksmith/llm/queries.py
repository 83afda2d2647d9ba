"""The operators applied to whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticksmith.llm import (bpe, html_text, language_id, mixing, near_dedup, packing, quality_classifier,
                           quality_rules, resampling, spelling, surrogates, top_k, warc)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKED_RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_path(name: str = RANK_FILE) -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret of PII_SURROGATE_KEY; without one, a fixed key that suits published test data only."""
    return os.environ.get("PII_SURROGATE_KEY", "no secret")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both results."""
    return bpe.token_digests(_table(spark, root, "documents"), rank_path())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose word windows agree by 75 % or more."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and isolation-forest verdict of every document."""
    return quality_rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, normalise them and list what is read back."""
    return warc.archive_round_trip(spark, _table(spark, root, "pages")).drop("payload", "url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, root, "pages")).drop("html")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out of training."""
    documents, held_out = _table(spark, root, "documents").select("doc_id", "text"), _fold(5) == 0
    model = quality_classifier.fit(documents, _table(spark, root, "labels").where(~held_out))
    return quality_classifier.classify(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector."""
    vectors = top_k.quantised(_table(spark, root, "embeddings"))
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document so that the sources meet their target weights."""
    return mixing.mix(_table(spark, root, "documents").select("doc_id", "text", "source")).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    documents, held_out = _table(spark, root, "documents"), _fold(4) == 2
    network, names = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, network, names).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in the place of personal data and secrets."""
    return surrogates.replace_personal_data(_table(spark, root, "documents").select("doc_id", "text"),
                                            surrogate_key())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 2048 tokens as can be."""
    pieces = packing.cut_documents(_table(spark, root, "documents"), rank_path(PACKED_RANK_FILE), 2048)
    return packing.pack(pieces.drop("token_ids"), 2048)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words with the forms they are variants of; every 199th word and document has a planted slip."""
    return spelling.spelling_variants(_table(spark, root, "documents"), damage_every=199)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
