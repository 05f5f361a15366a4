import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, substring

from starmart.llm import warc
from starmart.llm.queries import archived_pages
from starmart.llm.queries_sql import ARCHIVED_PAGES_SQL
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import with_conflicting_columns

# Synthetic pages. LARGE is exactly 1,000 bytes, and TRICKY mimics a WARC record boundary.
LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n"
PAGES = [
    (1, "https://a.example/é", LARGE),
    (5, "https://b.example/x y\r\nWARC-Type: forged", LARGE),
    (5, "https://b.example/x y\r\nWARC-Type: forged", LARGE),
    (None, None, LARGE),
    (6, "", SMALL),
    (7, "https://c.example", SMALL),
    (8, "https://d.example", None),
    (9, "https://e.example", ""),
    (10, "https://f.example", TRICKY),
    (11, "https://g.example", "long " * 600_000),
]


def pages(spark, rows):
    struct_type = pa.struct(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    df = spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, struct_type)))
    return with_conflicting_columns(df).withColumns(
        {"address": lit(1), "payload": lit(2)}
    )


def read_warc(data):
    """An independent reader, which trusts only Content-Length."""
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, rest[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield fields, rest[:length].partition(b"\r\n\r\n")[2]
        data = rest[length + 4 :]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.write_archive(pages(spark, PAGES), path, datetime(2024, 7, 1, tzinfo=UTC))
    return path


def test_payloads_are_deduplicated_by_digest(spark, archive):
    payloads = {(html or "").encode() for *_, html in PAGES}
    assert_rows(
        spark.read.parquet(f"{archive}/payloads"),
        [(hashlib.sha256(p).hexdigest(), p) for p in payloads],
    )


def test_revisit_records_reference_max_page_id_and_its_payload_metadata(spark, archive):
    index_df = warc.index_records(warc.read_archive(spark, archive))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 5) if page_id in (1, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(
        index_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_exported_files_round_trip_through_independent_reader(spark, archive, tmp_path):
    warc.export_warc_files(warc.read_archive(spark, archive), str(tmp_path / "files"))
    records = [
        record
        for path in tmp_path.glob("files/part-*")
        for record in read_warc(path.read_bytes())
    ]
    payloads_by_id = {fields["WARC-Record-ID"]: payload for fields, payload in records}
    restored = Counter()
    for fields, inline_payload in records:
        payload = (
            payloads_by_id[fields["WARC-Refers-To"]]
            if fields["WARC-Type"] == "revisit"
            else inline_payload
        )
        assert fields["WARC-Type"] == "response" or inline_payload == b""
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        assert fields["WARC-Date"] == "2024-07-01T00:00:00Z"
        restored[fields.get("Page-ID", "None"), payload.decode()] += 1
    assert restored == Counter((str(page_id), html or "") for page_id, _, html in PAGES)


@pytest.mark.parametrize("column", ["payload", "address"])
def test_corrupt_or_missing_payload_raises(spark, archive, tmp_path, column):
    # Intentionally corrupt a copy of the archive.
    payloads_df = spark.read.parquet(f"{archive}/payloads")
    payloads_df.withColumn(column, substring(column, 2, 2**30)).write.parquet(
        str(tmp_path / "payloads")
    )
    spark.read.parquet(f"{archive}/heads").write.parquet(str(tmp_path / "heads"))
    with pytest.raises(Exception, match="missing or damaged payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_archive_has_no_records(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path))
    assert_rows(warc.index_records(warc.read_archive(spark, str(tmp_path))), [])


def test_archive_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        archived_pages(spark, medium_dir), ARCHIVED_PAGES_SQL, medium_dir
    )
