"""Test that all operators handle empty tables, column name collisions and very long texts."""

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.byte_dedup import remove_repeated_bytes
from tallyworks.llm.decontamination import decontaminate
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.repetition import judge_repetition
from tallyworks.llm.secret_scan import scan_secrets
from tallyworks.llm.toxicity import train_toxicity_model
from tallyworks.llm.window_dedup import remove_repeated_windows
from tallyworks.sources.tables import create_small_dataframe
from tests.llm.corpus import create_docs_df, generate_text, records
from tests.support import assert_rows

# The token in this suffix is a dummy value for testing.
TEXT_SUFFIX = f"{generate_text(1, 40)} token=0123456789ab"
LONG_TEXT = f"{generate_text(2, 400_000)}\n{TEXT_SUFFIX}"


def score_toxicity(docs):
    labels = create_small_dataframe(docs.sparkSession, [], "doc_id long, toxic int")
    return train_toxicity_model(docs, labels).score(docs)


def find_ending(docs):
    benchmark = create_small_dataframe(
        docs.sparkSession, [(1, TEXT_SUFFIX)], "item_id long, text string"
    )
    return decontaminate(docs, benchmark)


# Maps each operator to a predicate that holds if it processes LONG_TEXT without truncation.
OPERATORS = {
    encode_pieces: lambda row: row["decoded"] == LONG_TEXT,
    find_ending: lambda row: row["hit_spans"] == [{"start": 400_000, "end": 400_042}],
    scan_secrets: lambda row: row["secrets"][-1]["end"] == len(LONG_TEXT),
    judge_repetition: lambda row: row["n_words"] == 400_041 and row["kept"] is True,
    remove_repeated_windows: lambda row: row["n_removed"] == 41,
    score_toxicity: lambda row: row["score"] < 0.5,
    drop_near_duplicates: lambda row: row["kept"] == "own",
    remove_repeated_bytes: lambda row: row["n_removed"] == len(TEXT_SUFFIX.encode()),
    remove_repeated_lines: lambda row: row["removed_lines"] == [1],
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    assert records(operator(create_docs_df(spark, []))) == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_rows_when_all_texts_are_null_or_blank(spark, operator):
    docs = [(1, None), (2, ""), (3, " \n")]
    assert_rows(
        operator(create_docs_df(spark, docs)).toArrow().select(["doc_id", "text"]), docs
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_long_texts_and_column_name_collisions(spark, operator):
    output_columns = "kept score ids N_WORDS n_removed removed_spans hit_spans clean_text secrets".split()
    passthrough_columns = "key_id key_hash ranges node row count target a.b".split()
    docs = create_docs_df(spark, [(1, TEXT_SUFFIX), (2, LONG_TEXT), (None, None)])
    docs = docs.withColumns(
        {name: F.lit("own") for name in output_columns + passthrough_columns}
    )
    result = operator(docs.withColumn("nothing", F.lit(None).cast("map<string, int>")))
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    assert rows_by_id.keys() == {1, 2, None} and OPERATORS[operator](rows_by_id[2])
    assert all(
        row[name] == "own"
        for row in rows_by_id.values()
        for name in passthrough_columns
    )
