import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starmart.storage.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import documents, generate_text


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows).withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text")}
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    alphabets = {"aa": "abcdefg", "bb": "stuvwxy"}
    clean_rows = [
        (doc_id, generate_text(rng, 80, alphabets[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ]
    benchmark_text = generate_text(rng, 30, alphabets["aa"])
    unique_line = generate_text(rng, 20, alphabets["aa"])
    edge_case_rows = [
        (None, generate_text(rng, 30_000, alphabets["bb"]), None),
        clean_rows[5],
    ]
    dirty_rows = [
        (30, "12345 !?", "aa"),
        (31, None, None),
        (32, "", "bb"),
        (40, f"{clean_rows[0][1]}\n{unique_line}", "aa"),
        (41, clean_rows[1][1], "bb"),
        (50, f"{clean_rows[2][1]} bad", "aa"),
        (60, f"{generate_text(rng, 50, alphabets['aa'])} {benchmark_text}", "aa"),
    ]
    write_tables(
        spark,
        tmp_path,
        [*clean_rows, *edge_case_rows, *dirty_rows],
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_ids = [row[0] for row in (*clean_rows, *edge_case_rows, *dirty_rows)]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [[30, 31, 32], [41], [5, 50], [60]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.columns == docs_df.columns
        assert_rows(
            filtered_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
        docs_df = filtered_df
    assert_rows(
        docs_df.filter("doc_id = 40").select("text", "n_chars"),
        [(unique_line, len(unique_line))],
    )
    first_chunks_df = pack_stage(spark, docs_df, str(tmp_path)).filter("start = 0")
    assert_rows(
        first_chunks_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "some words", "en"), (2, "Some  words", "en")]],
    ids=["empty", "copies"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        chunks_df.select("doc_id", "length", "sequence_id"), [(1, 3, 0)] if rows else []
    )
