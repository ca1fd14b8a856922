"""End-to-end pipeline tests with one injected case per stage. The toxic text is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.sources.tables import create_small_dataframe, table_path
from tests.llm.corpus import generate_text, records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text(-1000, 12)
QUESTION = generate_text(-2000, 20)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 20)) for n in range(200)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    benchmark_df = create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    unchanged = {n: generate_text(n, 60) for n in range(20, 200)}
    unchanged |= {
        300: f"{generate_text(300, 60)}\n{FOOTER}",
        301: None,
        302: "",
        None: generate_text(303, 9),
    }
    trimmed = {
        400: (generate_text(400, 60), f"\n{FOOTER}"),
        401: (generate_text(401, 900) + " ", QUESTION),
    }
    dropped = {n: f"{generate_text(n, 60)} grumbish" for n in [*range(20), 500]}
    dropped |= {
        501: generate_text(20, 60),
        502: generate_text(21, 59),
        503: f"{generate_text(503, 40)} {QUESTION}",
    }
    texts = unchanged | dropped | {n: "".join(parts) for n, parts in trimmed.items()}
    rows = [
        (n, text, None, "web", text and len(text) or 0) for n, text in texts.items()
    ]
    passthrough_columns = {
        name: F.lit("own") for name in ("score", "clean_text", "kept", "n_hit", "a.b")
    }
    docs_df = create_small_dataframe(spark, rows + rows[:1], SCHEMA).withColumns(
        passthrough_columns
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))

    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [*docs_df.columns, "ids", "n_tokens", "round_trips"]
    actual = records(result_df)
    expected = unchanged | {n: parts[0] for n, parts in trimmed.items()}
    assert {row["doc_id"]: row["text"] for row in actual} == expected and len(
        actual
    ) == len(expected)
    for row in actual:
        assert row["n_chars"] == len(row["text"] or "") and row["round_trips"]
        assert all(row[name] == "own" for name in passthrough_columns)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, data_dir, name, stage):
    docs_df = create_small_dataframe(spark, [], SCHEMA)
    result_df = stage(spark, docs_df, data_dir)
    assert records(result_df) == []
    assert (
        result_df.dtypes[:5] if name == "sentencepiece" else result_df.dtypes
    ) == docs_df.dtypes
