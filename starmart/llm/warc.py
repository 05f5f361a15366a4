"""A content-addressed web archive of WARC 1.1 records.

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads keyed by their SHA-256
address. ``heads`` stores each record's raw header bytes and the address of its payload. Joining the two
reconstructs the records byte for byte. Only built-in Spark functions are used.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from starmart.llm.linking import with_group_totals
from starmart.llm.workspace import Workspace
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting
from starmart.storage.scratch import materialize

_CRLF = "\r\n"
_BLANK_LINE = _CRLF * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADS_SCHEMA = "head binary, address string"
_PAYLOADS_SCHEMA = "address string, payload binary"


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write an archive to a new directory, with one record per (``page_id``, ``url``, ``html``) row.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Rows that tie for the largest id
    are all responses, and null ids sort lowest. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and other columns are ignored. Records are timestamped with ``captured_at``, which
    defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        _header_safe_url().alias("url"),
        payload.alias("payload"),
    )
    hashed = hashed.withColumn("address", sha2("payload", 256))
    with Workspace(pages.sparkSession) as workspace:
        metadata_cols = {
            "sha1": sha1("payload"),
            "size": octet_length("payload"),
            "record_id": _record_id(),
        }
        captures = workspace.keep(hashed.withColumns(metadata_cols).drop("payload"))
        fingerprint = struct("sha1", "size")
        grouped = with_group_totals(
            captures,
            "address",
            original=F.max(struct("page_id", "record_id", "url")),
            is_one_content=F.min(fingerprint) == F.max(fingerprint),
        )
        is_revisit = (col("size") >= min_revisit_bytes) & ~col("page_id").eqNullSafe(
            col("original.page_id")
        )
        head = _value_or_raise(
            _head(is_revisit, date),
            col("is_one_content"),
            "different payloads share the address ",
        )
        address = when(~is_revisit, col("address"))
        heads = grouped.select(
            head.cast("binary").alias("head"), address.alias("address")
        )

        # Write payloads first so that a header never references a missing payload.
        hashed.select("address", "payload").dropDuplicates(["address"]).write.parquet(
            f"{path}/payloads"
        )
        heads.write.parquet(f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record``. Fails if a payload is missing or its hash doesn't match its address."""
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    checked = payloads.withColumn("is_intact", sha2("payload", 256) == col("address"))
    # Force a sort-merge join: compressed payloads can look small enough to broadcast when they aren't.
    joined = salted_join(
        heads,
        checked.hint("shuffle_merge"),
        "address",
        "left",
        Salting.measure(heads, "address"),
    )
    payload = _value_or_raise(
        col("payload"), col("is_intact"), "missing or damaged payload "
    )
    body = when(col("address").isNull(), lit(b"")).otherwise(payload)
    return joined.select(
        concat("head", body, lit(_BLANK_LINE.encode())).alias("record")
    )


def export_warc_files(records: DataFrame, path: str) -> None:
    """Write records to a new directory as plain WARC files, one per task, for use with standard WARC tools."""
    without_terminator = substring(
        "record", 1, octet_length("record") - len(_BLANK_LINE)
    )
    records.select(without_terminator.cast("string")).write.text(
        path, lineSep=_BLANK_LINE
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the main header fields and ``payload`` from each ``record``. Revisit records have an empty payload."""
    text = col("record").cast("string")
    with_header = records.select(
        "record",
        substring_index(text, _BLANK_LINE, 1).alias("header"),
        (octet_length(substring_index(text, _BLANK_LINE, 2)) + len(_BLANK_LINE)).alias(
            "payload_start"
        ),
    )

    def extract_field(name: str) -> Column:
        return nullif(regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), lit(""))

    block_end = (
        octet_length("header")
        + len(_BLANK_LINE)
        + extract_field("Content-Length").cast("int")
    )
    return with_header.select(
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Refers-To").alias("original_record_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        substring(
            "record", col("payload_start") + 1, block_end - col("payload_start")
        ).alias("payload"),
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return each record's header fields with ``payload_bytes`` and ``payload_digest`` (SHA-1).

    Both are computed from the actual payload. Revisit records use the payload of the response they refer to.
    """
    metadata_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    with Workspace(records.sparkSession):
        parsed = materialize(
            parse_records(records).withColumns(metadata_cols).drop("payload")
        )
    responses = parsed.filter("record_type = 'response'").select(
        col("record_id").alias("holder"), *metadata_cols
    )
    entries = parsed.drop(*metadata_cols).withColumn(
        "holder", coalesce("original_record_id", "record_id")
    )
    salting = Salting.measure(entries, "holder")
    return salted_join(entries, responses.distinct(), "holder", "left", salting).drop(
        "holder"
    )


def _header_safe_url() -> Column:
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    digest = md5(concat_ws(" ", "page_id", "url", "address"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _head(is_revisit: Column, date: str) -> Column:
    """Build the WARC and HTTP headers that precede a payload."""
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_header = _header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return concat(warc_header, http_header)


def _header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(_CRLF, lit(start_line), *lines), lit(_BLANK_LINE))


def _value_or_raise(value: Column, condition: Column, error_prefix: str) -> Column:
    return when(condition, value).otherwise(
        raise_error(concat(lit(error_prefix), "address"))
    )
