"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import create_small_dataframe

Doc = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ne su ta vé ör ix on da pe ru gi bo 語".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that shares no passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, blanks, duplicate rows and IDs, boundary IDs and periodic text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\n "),
        (None, None),
        (None, generate_text(903, 60)),
        (904, generate_text(904, 60)),
        (904, generate_text(904, 60)),
        (905, generate_text(905, 60)),
        (905, generate_text(906, 60)),
        (2**63 - 1, "a" * 700),
        (-(2**63), "to be " * 150),
        (907, "one word \x00 😀\vNext\fLINE\r\n"),
    ]


def create_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a DataFrame of the documents with at most three partitions."""
    return create_small_dataframe(spark, docs, "doc_id long, text string").coalesce(3)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def flags_to_spans(flags: Iterable[bool]) -> list[dict]:
    """Return a half-open span for each maximal run of true flags."""
    runs = re.finditer("1+", "".join(str(int(flag)) for flag in flags))
    return [{"start": run.start(), "end": run.end()} for run in runs]


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")
