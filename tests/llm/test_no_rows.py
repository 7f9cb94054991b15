"""Every operator gives no rows for an empty table."""

import os

import pytest

from tidewater.llm import embedding_dedup, language_id, minhash_dedup, mixing, packing, quality_classifier, quality_rules, token_files
from tidewater.llm.tokens import read_model


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


def test_operators_on_empty_tables(spark, empty, tmp_out):
    words = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    labels = spark.createDataFrame([], "doc_id long, label int")
    token_files.write_token_files(empty, words, 1, f"{tmp_out}/ids")
    made = {
        "quality": quality_classifier.score(empty, quality_classifier.train(empty, labels)),
        "languages": language_id.identify_languages(empty, language_id.train(empty)),
        "mix": mixing.mix_sources(empty),
        "packing": packing.pack_documents(empty, words, 2),
        "near duplicates": minhash_dedup.near_duplicates(empty),
        "rules": quality_rules.judge_quality(empty),
        "vectors": embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        "token files": token_files.read_token_files(spark, f"{tmp_out}/ids"),
    }
    assert {name: frame.count() for name, frame in made.items()} == dict.fromkeys(made, 0)
