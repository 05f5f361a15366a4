import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import xxhash64

from starmart.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from starmart.llm.queries import documents_without_repeated_lines
from starmart.llm.suffix_array import suffix_array
from starmart.llm.workspace import Workspace
from starmart.sources.extracts import read_extract
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text


def brute_force_dedup(docs_df, min_chars):
    """Deduplicate lines by comparing each suffix with every earlier suffix that starts with the same line."""
    rows = docs_df.select("doc_id", xxhash64("text"), "text").collect()
    occurrences, results = defaultdict(list), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[1])):
        lines, removed_indices = [] if row.text is None else row.text.split("\n"), set()
        for start, line in enumerate(lines):
            matches = (
                os.path.commonprefix([lines[start:], prev_lines[offset:]])
                for prev_lines, offset in occurrences[line]
            )
            longest_match = max(matches, key=len, default=[])
            if sum(len(line) + 1 for line in longest_match) >= min_chars:
                removed_indices.update(range(start, start + len(longest_match)))
            occurrences[line].append((lines, start))
        text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        run_boundaries = sorted(removed_indices ^ {i + 1 for i in removed_indices})
        removed_runs = tuple(
            zip(run_boundaries[::2], run_boundaries[1::2], strict=True)
        )
        results[row] = (
            row.doc_id,
            None if row.text is None else text,
            len(removed_indices),
            removed_runs,
        )
    return Counter(results[row] for row in rows)


def collect_results(deduped_df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed_runs))) for row in deduped_df.collect()
    )


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(6)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(30)]
    sequences += [sequences[0], sequences[1] + [0], [1] * 15]
    symbol_rows = [
        (i * 100 + offset, i, symbol << 60, 0)
        for i, seq in enumerate(sequences)
        for offset, symbol in enumerate(seq)
    ]
    symbols_df = spark.createDataFrame(
        symbol_rows, "position long, sequence long, symbol_high long, symbol_low long"
    )
    with Workspace(spark) as workspace:
        rows = (
            suffix_array(workspace, symbols_df, largest_sorted_group=20)
            .orderBy("rank")
            .collect()
        )
    suffixes = [sequences[row.sequence][row.position % 100 :] for row in rows]
    assert [row.rank for row in rows] == list(range(len(symbol_rows)))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in rows] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([[], *suffixes])
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_overlapping_repeats_match_brute_force(spark):
    rng = random.Random(7)
    line_pool = [
        "",
        "}",
        "a",
        "é🎓é",
        "short one",
        "a line that is long enough alone",
        "exactly 11.",
        "only ten..",
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, generate_text(rng, 1)])
            for _ in range(rng.randint(1, 30))
        )
        for _ in range(150)
    ]
    texts += [
        *[texts[0]] * 70,
        "x\n" * 40,
        "y" * 1_000_000 + "\nend",
        "start\n" + "y" * 1_000_000,
    ]
    rng.shuffle(texts)
    docs_df = documents(
        spark,
        [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, texts[3]), (5, texts[6])],
    )
    assert collect_results(
        remove_repeated_lines(docs_df, min_chars=12, largest_sorted_group=75)
    ) == brute_force_dedup(docs_df, 12)


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_dedup(read_extract(spark, medium_dir, "documents"), 50)
    assert (
        collect_results(documents_without_repeated_lines(spark, medium_dir)) == expected
    )


def test_drop_repeated_lines_preserves_columns_and_drops_blank_documents(spark):
    docs_df = documents(
        spark,
        [
            (2, "new\nsame line\n}\nend\n}"),
            (1, "same line\n}"),
            (3, "same line\n "),
            (4, None),
        ],
    )
    deduped_df = drop_repeated_lines(docs_df, min_chars=10)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.filter("key = 'untouched'").select("doc_id", "text"),
        [(1, "same line\n}"), (2, "new\nend\n}")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])
