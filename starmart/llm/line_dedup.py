"""Deduplication of repeated runs of lines, using only built-in Spark functions.

Each document is a sequence of line IDs. In their suffix array, all occurrences of a run of ``n`` lines
form a contiguous interval in which adjacent suffixes have a longest common prefix (LCP) of at least ``n``.
The first occurrence in each interval is kept and the rest are removed. Only the shortest runs that meet
the length threshold are looked up; overlapping runs are then merged into maximal repeats.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.documents import (
    document_key,
    text_digest,
    select_id_and_text,
    join_findings,
)
from starmart.llm.suffix_array import LARGEST_SORTED_GROUP, suffix_array
from starmart.llm.workspace import Workspace
from starmart.storage.scratch import materialize

DEFAULT_MIN_CHARS = 50


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = DEFAULT_MIN_CHARS,
    largest_sorted_group: int = LARGEST_SORTED_GROUP,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, keeping only the first occurrence of each run of lines.

    Lines are split on ``\\n`` and compared exactly. A run must have at least ``min_chars`` characters, counting
    one per line ending, so a blank line or a single brace is only removed as part of a longer repeat.
    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then line number.

    ``removed_lines`` is the number of lines removed, and ``removed_runs`` lists their ranges as ``first_line``
    (zero-based) and ``end_line`` (exclusive). A fully duplicated text becomes empty, and a null text stays null.
    Rows with the same ID and text count as one document and are not deduplicated against each other. Other
    columns are ignored. ``largest_sorted_group`` affects only the query plan.
    """
    runs = coalesce("removed_runs", array())
    removed_lines = aggregate(
        runs, lit(0), lambda total, run: total + run["end_line"] - run["first_line"]
    )
    return _dedup_lines(
        select_id_and_text(docs), min_chars, largest_sorted_group
    ).select(
        "document.doc_id",
        "text",
        removed_lines.cast("long").alias("removed_lines"),
        runs.alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = DEFAULT_MIN_CHARS
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, keeping all columns and dropping null or blank results."""
    # Use explode because a filter would be pushed below the projection and rebuild each text a second time.
    non_blank_text = explode(F.filter(array("text"), lambda text: text.rlike(r"\S")))
    deduped = _dedup_lines(docs, min_chars, LARGEST_SORTED_GROUP).select(
        "document", non_blank_text.alias("text")
    )
    return deduped.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def _dedup_lines(
    docs: DataFrame, min_chars: int, largest_sorted_group: int
) -> DataFrame:
    """Return each ``document`` with its ``removed_runs`` (null if none) and deduplicated ``text``."""
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.stage(_lines(docs), size=count("*"))
        candidates = _shortest_runs(
            suffix_array(workspace, lines.rows, largest_sorted_group), min_chars
        )
        duplicates = _duplicate_runs(
            workspace.keep(candidates),
            block_bits=lines.metrics["size"].bit_length() // 2,
        )
        removals = materialize(_merge_runs_by_document(duplicates))
    runs = col("removed_runs")
    text = col("document.text")
    return (
        join_findings(docs, document_key(), removals)
        .withColumn("lines", when(runs.isNotNull(), split(text, "\n")))
        .withColumn(
            "text",
            when(runs.isNull(), text).otherwise(_text_without_runs(runs, col("lines"))),
        )
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Explode texts into lines, each with a hash ID, weight, sort key (``place``) and position for the suffix array."""
    lines = select_id_and_text(docs).withColumn("digest", text_digest())
    lines = lines.select(
        "doc_id", "digest", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnumbered"), "doc_id", "digest", "line_no"
    )
    return lines.withColumn("position", monotonically_increasing_id()).select(
        "position",
        (col("position") - col("line_no")).alias("sequence"),
        xxhash64("line").alias("symbol_high"),
        xxhash64(octet_length("line"), "line").alias("symbol_low"),
        (length("line") + 1).alias("weight"),
        sort_key.alias("place"),
    )


def _shortest_runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Find runs that meet ``min_chars`` but would fall below it without their first line or without their last.

    These cover every line of any longer run, and there are at most two per line.
    """
    sequence_window = Window.partitionBy("last")
    position_window = sequence_window.orderBy("position")
    char_window = sequence_window.orderBy("chars_before").rangeBetween(0, min_chars - 1)
    min_length = when(
        F.sum("weight").over(char_window) >= min_chars, count("*").over(char_window)
    )
    max_length = coalesce(
        lead("needed").over(position_window), col("last") - col("position") + 1
    )
    return (
        suffixes.withColumn(
            "chars_before", F.sum("weight").over(position_window) - col("weight")
        )
        .withColumn("needed", min_length)
        .withColumn("longest", greatest("needed", max_length))
        .filter(col("needed").isNotNull())
        .select(
            "rank",
            "lcp",
            "place",
            explode(sequence("needed", "longest")).alias("length"),
        )
    )


def _duplicate_runs(runs: DataFrame, block_bits: int) -> DataFrame:
    """Return the ``place`` and ``length`` of every run except the first occurrence in each LCP interval.

    The suffix array is scanned in blocks to distribute large intervals across tasks. Only the two
    intervals at each block's boundaries, each aggregated to one row, are then merged across blocks.
    """
    block_window = Window.partitionBy("length", "block")
    interval_start = when(col("lcp") < col("length"), col("rank"))
    block_intervals = (
        runs.withColumn("block", shiftright("rank", block_bits))
        .withColumn(
            "interval", F.max(interval_start).over(block_window.orderBy("rank"))
        )
        .groupBy("length", "block", "interval")
        .agg(F.min("place").alias("place"))
    )
    enclosing_block = when(
        col("interval") < F.max("interval").over(block_window), col("block")
    )
    merge_window = Window.partitionBy("length", "enclosing_block").orderBy(
        "block", "interval"
    )
    first_occurrences = (
        block_intervals.withColumn("enclosing_block", enclosing_block)
        .withColumn("interval", F.max("interval").over(merge_window))
        .groupBy("length", "enclosing_block", "interval")
        .agg(F.min("place").alias("place"))
    )
    flagged = runs.select("place", "length", lit(True).alias("is_later"))
    flagged = flagged.union(first_occurrences.select("place", "length", lit(False)))
    return (
        flagged.groupBy("place", "length")
        .agg(every("is_later").alias("is_later"))
        .filter("is_later")
    )


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs and collect them into ``removed_runs`` per document ``key``."""
    spans = runs.select("place.*", "length").select(
        document_key(col("digest")).alias("key"),
        col("line_no").alias("first_line"),
        (col("line_no") + col("length")).cast("int").alias("end_line"),
    )
    span_window = Window.partitionBy("key").orderBy("first_line", "end_line")
    prev_max_end = F.max("end_line").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("first_line") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(span_window))
        .groupBy("key", "run")
        .agg(
            struct(
                F.min("first_line").alias("first_line"),
                F.max("end_line").alias("end_line"),
            ).alias("span")
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed_runs"))
    )


def _text_without_runs(runs: Column, lines: Column) -> Column:
    starts = array_prepend(runs["end_line"], 0)
    ends = array_append(runs["first_line"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
