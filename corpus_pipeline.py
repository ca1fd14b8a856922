"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
standard tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import decontaminate
from tallyworks.llm.documents import temp_column_name, checkpoint_table, text_or_empty
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.pieces import encode_pieces
from tallyworks.llm.toxicity import is_held_out, train_toxicity_model
from tallyworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    preserver = _ColumnPreserver(docs)
    scored = train_toxicity_model(docs, labels).score(preserver.hidden)
    return preserver.restored(scored.filter(F.col("predicted") == 0))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that become blank."""
    preserver = _ColumnPreserver(docs)
    is_modified = F.size("removed_lines") > 0
    deduped = remove_repeated_lines(preserver.hidden).filter(
        ~is_modified | F.col("clean_text").rlike(r"\S")
    )
    return preserver.restored(deduped, is_modified)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with minor overlap."""
    preserver = _ColumnPreserver(docs)
    flagged = decontaminate(preserver.hidden, read_table(spark, sf_dir, "benchmark"))
    return preserver.restored(
        flagged.filter(~F.col("contaminated")), F.col("n_hit") > 0
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.col("decoded") == text_or_empty(),
    }
    return encode_pieces(docs).withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", remove_benchmark),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs


class _ColumnPreserver:
    """Temporarily renames pass-through columns to avoid collisions with an operator's output."""

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        shared_columns = {"doc_id", "text", "n_chars"}
        self.hidden = docs.toDF(
            *(
                c if c in shared_columns else temp_column_name("own")
                for c in self._names
            )
        )

    def restored(
        self, result: DataFrame, is_modified: Column | None = None
    ) -> DataFrame:
        """Restore the original columns, applying ``clean_text`` where ``is_modified`` is true."""
        if is_modified is not None:
            updates = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
            for name in updates.keys() & self._names:
                value = updates[name].cast(result.schema[name].dataType)
                result = result.withColumn(
                    name, F.when(is_modified, value).otherwise(F.col(name))
                )
        return result.select(self.hidden.columns).toDF(*self._names)
