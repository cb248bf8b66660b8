from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from pitchwire.llm.cluster import stored
from tests.llm.texts import collect_by_id, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected string, component_id string"


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    source_rows = [
        tuple(row.values())
        for row in pq.read_table(input_dir / "documents.parquet").to_pylist()
    ]
    english_words = " ".join(
        text for _, text, lang, *_ in source_rows if lang == "en"
    ).split()[::-1]
    unique_texts = [
        " ".join(english_words[start : start + 300]) for start in range(0, 3000, 300)
    ]
    benchmark_text = pq.read_table(input_dir / "benchmark.parquet")["text"][0].as_py()
    valid_texts = {
        1001: "\n".join(unique_texts[:4]),
        1002: unique_texts[4],
        1003: " ".join(english_words[3000:]),
    }
    rejects_by_stage = {
        "language_id": {2001: None, 2002: "", 2003: "12 34"},
        "line_dedup": {2004: valid_texts[1001]},
        "near_duplicates": {2005: valid_texts[1002] + " and the"},
        "decontamination": {
            2006: f"{unique_texts[5]} {benchmark_text} {unique_texts[6]}"
        },
        "sentencepiece": {},
    }
    texts = valid_texts | {
        doc_id: text
        for rejects in rejects_by_stage.values()
        for doc_id, text in rejects.items()
    }
    injected_rows = [
        (doc_id, text, None, None, None, "a", "b") for doc_id, text in texts.items()
    ]
    docs_df, expected_ids = table(
        spark,
        [*source_rows, *injected_rows, injected_rows[0], (None, unique_texts[7])],
        SCHEMA,
    ), set(texts)
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stored(stage(spark, docs_df, str(input_dir)), name)
        expected_ids -= rejects_by_stage[name].keys()
        assert {
            row.doc_id for row in docs_df.filter("doc_id > 1000").collect()
        } == expected_ids
    rows = collect_by_id(docs_df)
    assert all(row["round_trip"] and row["parity"] for row in rows.values())
    assert (
        rows[1002]["n_chars"],
        rows[1002]["rejected"],
        rows[1002]["component_id"],
    ) == (len(valid_texts[1002]), "a", "b")
    assert len(rows) > 0.8 * len(source_rows)


def test_empty_tables(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
