"""DuckDB reference queries for the results of the jobs in ``queries``, where expressible in SQL."""

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest_id FROM pages)
"""

# Bitwise CRC-32 of an id's decimal digits. Each digit is followed by seven zeros, giving eight shifts per byte.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

UNIGRAM_SCORES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce({_ID_CRC32} % 10 = 0, false) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen, sum(seen) OVER () AS total,
           count_if(seen > 0) OVER () AS kinds
    FROM tokens GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known,
       max(total)::BIGINT AS train_tokens, sum(log10((seen + 0.1) / (total + 0.1 * (kinds + 1)))) AS base_score
FROM tokens JOIN counts USING (token) GROUP BY row_no, doc_id, held_out
"""
