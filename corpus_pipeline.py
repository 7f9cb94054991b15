"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before wrote. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import minhash_dedup, mixing, packing, quality_classifier, queries, substring_dedup
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from ``labels``, rejects."""
    return quality_classifier.keep_good(docs, queries.quality_model(spark, docs, data_dir), queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; characters that a cut splits go too."""
    cut = substring_dedup.cut_repeats(docs, carry=[c for c in docs.columns if c != "text"])
    columns = {c: F.col("left") if c == "text" else F.col("carried")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[c.alias(name) for name, c in columns.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have shares by the roots of their sizes, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer(), queries.PACK_END_ID, with_ids=True)


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them go to the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
