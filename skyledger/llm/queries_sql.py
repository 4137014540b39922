"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)),
hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (width, passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER equal_payloads, page_id), NULL) AS refers_to
    FROM payloads WINDOW equal_payloads AS (PARTITION BY payload_digest))
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term, count(*) AS uses FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, kept.uses AS in_language, coalesce(used.uses, 0) AS in_group
    FROM sources JOIN kept USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM uses GROUP BY ALL) used USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (in_group + 1) // sum(in_group + 1) OVER one_group AS p,
        1 + 1000000000::HUGEINT * (in_language + 1) // sum(in_language + 1) OVER one_group AS q
    FROM counts WINDOW one_group AS (PARTITION BY lang, source)),
departures AS (
    SELECT one.lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares one JOIN shares other USING (lang, term) GROUP BY ALL),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN departures USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE in_group > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200
"""
