"""Small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "member",
    "position",
    "rank",
    "batch",
    "part",
    "start",
    "ids",
    "kept",
    "a.b",
)

# Nulls, blank texts, a duplicate row, a duplicate id, int64 boundary ids, and commonly mishandled characters.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n "),
    (None, "a row without an id"),
    (None, None),
    (9004, "this row is here twice"),
    (9004, "this row is here twice"),
    (9005, "one id with"),
    (9005, "two texts"),
    (-(2**63), "ÉCOLE école 學校 🎓\u00a0no-break\u2003em \x00nul\x0bvertical\r\n"),
    (2**63 - 1, "x" * 5000),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``lang``, plus columns that test for name collisions."""
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    columns = {
        name: pa.array([(*row, None)[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(fields)
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMNS})


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(generate_words(rng, num_words, alphabet))


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
