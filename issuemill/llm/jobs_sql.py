"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_REPORT = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, {_WORDS} AS words FROM documents
),
tests AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS run
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
runs AS (
    SELECT line, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM tests)
),
found AS (
    SELECT line, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT line, item_id, unnest(range(start, start + size)) AS place
        FROM runs JOIN tests USING (size, run)
    ) GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (line)
"""

NEAR_DUPLICATE_REPORT = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]
    ) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
),
components AS (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)
"""

FORMATTED_CHATS = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
written AS (
    SELECT *, md5(concat_ws(':', length(role), role, text)) AS digest,
        '<|im_start|>' || role || chr(10) AS head,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
),
placed AS (
    SELECT *, sum(length(head || body) + 1) OVER so_far - 1 AS stop,
        string_agg(digest, '') OVER so_far AS history
    FROM written
    WINDOW so_far AS (
        PARTITION BY conv_id
        ORDER BY turn NULLS FIRST, list_position(['system', 'user', 'assistant'], role) NULLS FIRST,
            digest
    )
),
chats AS (SELECT conv_id, count(*) AS n_turns, max(history) AS history FROM placed GROUP BY ALL),
kept AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies FROM chats
    WHERE history NOT IN (SELECT left(history, length(history) - 32) FROM placed)
    GROUP BY history, n_turns
)
SELECT conv_id, length(history) // 32 - 1 AS position, n_turns, n_copies,
    (stop - length(head || body))::BIGINT AS start, head || body || chr(10) AS text,
    IF(role = 'assistant', stop - length(body), NULL)::BIGINT AS trained_start,
    IF(role = 'assistant', stop, NULL)::BIGINT AS trained_end
FROM kept JOIN placed USING (conv_id)
"""
