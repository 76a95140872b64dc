"""Reference DuckDB queries that the tests use to verify some of the reports. They are not designed to scale."""

PAGE_INDEX_SQL = r"""
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url, coalesce(html, '') AS html FROM pages
), planned AS (
    SELECT *, if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       replace(replace(replace(replace(url, chr(9), '%09'), chr(10), '%0A'), chr(13), '%0D'), ' ', '%20') AS url
FROM planned
"""

QUALITY_RESULTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, source, text AS given, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT n, i, count(*) OVER (PARTITION BY n, one, two, three) AS found
    FROM (
        SELECT n, generate_subscripts(words, 1) AS i,
               unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM docs
    )
), repeats AS (
    SELECT n, count(DISTINCT place) AS words
    FROM (SELECT n, unnest(range(i, i + 3)) AS place FROM windows WHERE found > 1) GROUP BY n
), lines AS (
    SELECT *, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g') AS plain
    FROM (
        SELECT n, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line,
               count(DISTINCT [given]) OVER (PARTITION BY source) AS total
        FROM docs
    )
), per_document AS (
    SELECT n, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed_lines,
           sum(if(frequent, len(words), 0))::BIGINT AS removed_words
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, plain) > greatest(4, total / 100) AS frequent
        FROM lines WHERE len(words) > 0
    ) GROUP BY n
)
SELECT doc_id, len(docs.words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeats.words, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0) AS n_removed_words
FROM docs LEFT JOIN repeats USING (n) LEFT JOIN per_document USING (n)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), postings AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM docs)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY i = 1 OR count(*) OVER ahead = 4
    )
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id) GROUP BY ALL
"""

EXACT_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), items AS (
    SELECT id AS item_id, words, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), sought AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase FROM items
), present AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place FROM present JOIN sought USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
