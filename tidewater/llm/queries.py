"""The operators applied to the stored tables, each with its settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    embedding_dedup, language_id, minhash_dedup, mixing, packing, quality_classifier, quality_rules, substring_dedup, swap_packing, token_files,
    tokenizer_alignment,
)
from tidewater.llm.tokens import read_model
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

PACK_END_ID = 2
FILE_END_ID = 1
#: Scores from here on count as good.
GOOD_SCORE = 0.3


def word_tokenizer() -> str:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces in training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), PACK_END_ID)


def pack_whole_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces in as few sequences of at most 4096 tokens as possible; documents that fit in one stay whole."""
    return swap_packing.pack_whole_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), FILE_END_ID)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer fit together in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    aligned = tokenizer_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), read_model(os.path.join(folder, "byte_bpe_50k.json")), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def token_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of each document in the token files written from the corpus."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), word_tokenizer(), FILE_END_ID, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 80% or more, and the one kept of each."""
    return minhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), n_words=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that each source has a share by the root of its size, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the limits of its language and source."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier one has."""
    cut = substring_dedup.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality_classifier.Model:
    """A model learnt from four fifths of the labelled documents; the others are held out."""
    labels = read_table(spark, data_dir, "labels").filter(_fold(5) != 0)
    return quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them, and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.filter(_fold(3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
