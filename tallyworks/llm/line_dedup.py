"""Line-level deduplication that removes repeated runs of lines using only DataFrame operations."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.documents import (
    KEY,
    keyed_texts,
    checkpoint_table,
    checkpoint_with_cleanup,
    text_or_empty,
    join_results,
)
from tallyworks.llm.line_suffixes import suffix_array
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ranking import with_running_totals


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_line_chars: int = 50,
    doublings_per_round: int = 2,
    min_occurrences: int = 10,
) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence in the corpus.

    A run must have at least ``min_lines`` lines, or be a single line that is unlikely to repeat by
    chance: one with at least ``min_line_chars`` characters or ``min_occurrences`` occurrences in
    the corpus. A short line with no letter or digit, such as a closing brace, is treated as
    structural and is removed only as part of a longer run.

    Lines are split on line feeds and compared without normalization. Blank lines are ignored when
    matching and are removed only from inside a run. Runs never cross document boundaries, and
    duplicate rows count as a single document.

    Adds ``removed_lines`` (zero-based line numbers), ``clean_text``, and ``longest_run``: the line
    count of the document's longest repeated run, whether or not it is the first occurrence.
    """
    if min_lines < 1 or doublings_per_round < 1:
        raise ValueError("min_lines and doublings_per_round must be at least 1")
    find_lines = partial(
        _find_lines_to_remove,
        docs,
        min_lines,
        min_line_chars,
        doublings_per_round,
        min_occurrences,
    )
    result = join_results(
        docs, checkpoint_with_cleanup(find_lines, docs.sparkSession, "lines")
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "longest_run": F.coalesce("longest_run", F.lit(0)),
        }
    )
    return result.withColumn(
        "clean_text", _remove_lines(text_or_empty(), F.col("removed_lines"))
    )


def _find_lines_to_remove(
    docs: DataFrame,
    min_lines: int,
    min_line_chars: int,
    doublings_per_round: int,
    min_occurrences: int,
) -> DataFrame:
    """Return the key, ``removed_lines`` and ``longest_run`` per document with a repeated line."""
    lines = checkpoint_table(_find_repeated_lines(docs, min_lines), "repeated-lines")
    suffixes = suffix_array(lines, doublings_per_round)
    # Count after row deduplication so that duplicate rows do not inflate line frequencies.
    line_counts = lines.filter("has_word").groupBy("symbol").count()
    frequent_lines = checkpoint_table(
        line_counts.filter(F.col("count") >= min_occurrences), "frequent-lines"
    )
    with_counts = join_lookup(lines, frequent_lines, "symbol", "left")
    flagged_lines = with_counts.join(
        _mark_first_occurrences(suffixes, min_lines), "position", "left"
    )

    starts_duplicate_run = F.col("run_end").isNotNull() & F.col("is_first_run").isNull()
    is_long_or_frequent = (F.col("chars") >= min_line_chars) | F.col(
        "count"
    ).isNotNull()
    is_duplicate_line = is_long_or_frequent & F.col("is_first_line").isNull()
    removal_end = F.when(starts_duplicate_run, F.col("run_end")).when(
        is_duplicate_line, F.col("number")
    )
    removed_lines = F.flatten(F.collect_list(F.sequence("number", removal_end)))
    return flagged_lines.groupBy(*KEY).agg(
        F.sort_array(F.array_distinct(removed_lines)).alias("removed_lines"),
        F.max(F.coalesce("shared", "remaining")).alias("longest_run"),
    )


def _find_repeated_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return lines that occur at least twice, as suffix array input sequences in corpus order.

    A unique line cannot be part of a repeat, so it only terminates a sequence and is omitted.
    """

    def to_line_struct(line: Column, line_number: Column) -> Column:
        fields = (
            line_number.alias("number"),
            F.md5(line).alias("digest"),
            F.length(line).alias("chars"),
        )
        has_word = line.rlike(r"[\p{L}\p{N}]").alias("has_word")
        return F.when(line.rlike(r"\S"), F.struct(*fields, has_word))

    non_blank_lines = F.array_compact(
        F.transform(F.split("text", "\n"), to_line_struct)
    )
    lines = keyed_texts(docs).select(
        *KEY, F.posexplode(non_blank_lines).alias("index", "line")
    )
    lines = checkpoint_table(lines.select(*KEY, "index", "line.*"), "lines")
    repeated_digests = lines.groupBy("digest").count().filter(F.col("count") > 1)
    line_ids = repeated_digests.select(
        "digest", F.monotonically_increasing_id().alias("symbol")
    )
    lines = (
        join_lookup(lines, checkpoint_table(line_ids, "line-ids"), "digest")
        .drop("digest")
        .distinct()
    )

    sequence_id = F.col("index") - F.row_number().over(
        Window.partitionBy(*KEY).orderBy("index")
    )
    reverse_window = Window.partitionBy(*KEY, "skipped").orderBy(F.desc("index"))
    sequences = lines.withColumn("skipped", sequence_id).withColumns(
        {
            "remaining": F.row_number().over(reverse_window),
            "run_end": F.lag("number", min_lines - 1).over(reverse_window),
        }
    )
    symbols = sequences.drop("skipped", "index")
    return with_running_totals(symbols, [*KEY, "number"], {"position": F.lit(1)})


def _mark_first_occurrences(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Flag the earliest position in each LCP interval; all other positions are duplicates.

    Suffixes that start with the same ``min_lines`` lines occupy a contiguous interval of slots,
    which ends where the longest common prefix (LCP) drops below that depth. ``shared`` is the depth
    of a position's innermost interval, i.e. the length of the maximal repeat starting there.
    """
    is_interval_start = (F.col("lcp") < min_lines).cast("int")
    intervals = with_running_totals(suffixes, ["slot"], {"interval": is_interval_start})
    first_position = F.min("position").alias("position")
    repeat_length = F.when(F.col("copies") > 1, F.col("remaining")).otherwise(
        F.col("lcp")
    )
    marker_dfs = [
        intervals.groupBy("interval").agg(
            first_position, F.lit(True).alias("is_first_run")
        ),
        suffixes.groupBy("symbol").agg(
            first_position, F.lit(True).alias("is_first_line")
        ),
        suffixes.select("position", repeat_length.alias("shared")),
        suffixes.filter(F.col("lcp") > 0)
        .select("previous", "lcp")
        .toDF("position", "shared"),
    ]
    markers = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), marker_dfs
    )
    marker_cols = "is_first_run", "is_first_line", "shared"
    return markers.groupBy("position").agg(
        *(F.max(name).alias(name) for name in marker_cols)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    # Bind the split text through a single-element array to avoid re-splitting it for every line.
    clean_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(F.size(line_numbers) > 0, clean_text).otherwise(text)
