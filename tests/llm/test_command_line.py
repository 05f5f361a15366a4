import pytest

from starmart.llm.__main__ import main
from starmart.sources.extracts import read_extract


def test_job_writes_output(spark, small_dir, tmp_path):
    main(["document_secrets", small_dir, str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_extract(spark, small_dir, "documents").count()
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "five-word shingles" in " ".join(capsys.readouterr().out.split())
