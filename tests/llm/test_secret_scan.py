"""Tests for secret detection and redaction. All credentials in this file are fake and grant no access."""

import base64
import hashlib
import random
import re
import string
import zlib

from starmart.llm.queries import document_secrets
from starmart.llm.secret_rules import GENERIC_RULES, has_bech32_check
from starmart.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "secretoken",
    ),
    *("=", "=", ":", " ", "  ", '"', "'", "\n", "é", "🎓", "İ"),
    *(
        "AKIA",
        "akia",
        "ABCDEFGH",
        "01234567",
        "0123456789ab",
        "deadbeefdeadbeefdeadbee",
        "x",
    ),
]


def reference_scan(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def test_secret_scan_job_matches_reference_scan(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)]
    texts += [
        "token=token: abcdefg",
        "f" * 24,
        "f" * 23,
        "filler " * 300_000 + "secret = 'at-the-end'",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = reference_scan(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == rule.kind for span in spans) for rule in GENERIC_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(
        sum(row[column_index] for row in expected) > 3 for column_index in (1, 2, 3)
    )
    assert_rows(document_secrets(spark, str(tmp_path)), expected)


def test_secret_scan_job_includes_keyword_in_assignment_span(spark, tmp_path):
    docs_df = documents(spark, [(1, f"🎓 Token = '{'a' * 24}'")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        document_secrets(spark, str(tmp_path)).select("spans"),
        [("assign:2:35,hex:11:35",)],
    )
    assert_rows(
        find_secrets(docs_df).selectExpr("inline(secrets)"),
        [("assign", 11, 35), ("hex", 11, 35)],
    )


def test_structured_secrets_are_detected_only_when_valid(spark):
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForThisTestOnlyMadeUpFor"
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), base62, 6)
    wallet = bytes.fromhex("0488ade4") + bytes(9) + b"made up" * 9 + b"!!"
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    secrets = {
        "github_token": f"ghp_{body_with_checksum}",
        "npm_token": f"npm_{body_with_checksum}",
        "wallet_key": encode_base_n(
            int.from_bytes(wallet),
            [digit for digit in base62 if digit not in "0IOl"],
            111,
        ),
        # Encodes 32 bytes of 0x42.
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "web_token": f"{header}.bWFkZSB1cA.{'Z' * 43}",
        "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 10}\n-----END EC PRIVATE KEY-----",
    }
    corrupted_secrets = [secret[:18] + "Q" + secret[19:] for secret in secrets.values()]
    rows = [
        (n, f"é {secret}.")
        for n, secret in enumerate([*secrets.values(), *corrupted_secrets])
    ]
    findings_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_rows(
        findings_df,
        [
            (n, kind, 2, 2 + len(secret))
            for n, (kind, secret) in enumerate(secrets.items())
        ],
    )


def test_bech32_accepts_spec_test_vectors():
    assert has_bech32_check("A12UEL5L")
    assert has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_check("A12UEL5M")


def test_overlapping_secrets_are_masked_once(spark):
    docs_df = documents(
        spark,
        [
            (1, f"🎓 token=x{'a' * 30}z, passwd: hunter22 ok"),
            (2, None),
            (3, ""),
            (4, "clean"),
        ],
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "🎓 token=#, passwd: # ok"), (2, None), (3, ""), (4, "clean")],
    )


def test_empty_input_returns_no_secrets(spark):
    assert_rows(find_secrets(documents(spark, [])), [])
