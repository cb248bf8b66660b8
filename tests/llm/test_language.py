from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from pitchwire.llm.language import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from pitchwire.llm.queries import languages
from tests.llm.texts import collect_by_id, table

SCHEMA = "doc_id long, text string, lang string, score string"
# Syllables for two synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["zor", "bré", "wix", "pü", "qued"],
}


def generate_sentence(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def test_held_out_accuracy(spark, data_dir):
    ground_truth = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    predictions = collect_by_id(languages(spark, str(data_dir / "sf0.01")))
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in ground_truth
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        sum(prediction["lang_pred"] == lang for prediction, lang in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
    assert sum(prediction["rejected"] for prediction, _ in held_out) <= 0.01 * len(
        held_out
    )
    assert all(0 <= prediction["score"] <= 1 for prediction in predictions.values())


def test_edge_case_texts_and_low_score_margins(spark):
    rng = random.Random(6)
    train_rows = [
        (None, generate_sentence(rng, lang, 80), lang, "clash")
        for lang in ["aa"] * 30 + ["bb"] * 20
    ]
    train_rows += [
        (1, None, "cc", None),
        (2, "123", "dd", None),
        (3, "unlabelled", None, None),
    ] + train_rows[-1:] * 50
    dictionaries = train_dictionaries(table(spark, train_rows, SCHEMA))
    assert list(dictionaries) == ["aa", "bb"]
    with pytest.raises(ValueError):
        train_dictionaries(table(spark, train_rows, SCHEMA), max_languages=1)

    mostly_bb = (
        generate_sentence(rng, "aa", 2000) + " " + generate_sentence(rng, "bb", 200_000)
    )
    texts = [
        None,
        "",
        "12 + 3!",
        "中",
        generate_sentence(rng, "aa", 8).upper(),
        mostly_bb,
        mostly_bb,
    ]
    documents_df = table(spark, [(7, text, "wrong", "clash") for text in texts], SCHEMA)
    predictions = [
        (row.lang_pred, row.rejected)
        for row in identify_language(documents_df, dictionaries).collect()
    ]
    assert predictions == [("und", True)] * 3 + [
        ("aa", True),
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert (
        drop_unidentified(documents_df, dictionaries).collect()
        == documents_df.collect()[4:]
    )
    assert (
        identify_language(documents_df, {"aa": dictionaries["aa"]}).collect()[4].score
        > 0.1
    )


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = train_dictionaries(table(spark, [], SCHEMA))
    assert identify_language(table(spark, [], SCHEMA), dictionaries).collect() == []
    assert (
        identify_language(table(spark, [(1, "text", None, None)], SCHEMA), dictionaries)
        .first()
        .lang_pred
        == "und"
    )
