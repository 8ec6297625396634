"""Reference DuckDB queries for some of the corpus jobs, over views named after the jobs' input tables.

The queries favor clarity over scalability, and the tests compare the jobs' output against them.
"""

from formbook.llm.jobs import INFILL_SEED, PASSAGE_BYTES

# Explode to one row per byte. A byte is removed if any window covering it duplicates an earlier window.
REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts),
windows AS (SELECT doc_id, place, bytes[place : place + {PASSAGE_BYTES - 1}] AS ahead FROM places),
judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
           octet_length(ahead) = {PASSAGE_BYTES}
               AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {PASSAGE_BYTES - 1} PRECEDING) AS removed
    FROM judged
),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

# Split each text into a list of lines and slice it directly, without building an index.
INFILL_EXAMPLES_SQL = rf"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           sha256('{INFILL_SEED}:' || doc_id) AS digest,
           [('0x' || substr(digest, digit, 8))::BIGINT FOR digit IN [1, 9, 17, 25]] AS draws,
           list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
           CASE WHEN regexp_matches(whole, '^$|<[PSM]>') THEN 'plain' WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END
               AS form,
           coalesce(array_to_string(lines[1 : cuts[1]], ''), '') AS head,
           coalesce(array_to_string(lines[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1 : n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# One row per conversation, with its ordered list of turns.
CONVERSATION_TURNS_SQL = """
SELECT conv_id,
       list({role: role, text: text} ORDER BY turn NULLS FIRST, role, left(text, 64), digest) AS turns
FROM (
    SELECT *, md5(length(role) || ':' || role || text) AS digest
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
)
GROUP BY conv_id
"""

# Build the trie of the turn lists in ``members``: enumerate every prefix and group equal prefixes into one node.
TRIE_NODES_SQL = """
WITH openings AS (
    SELECT conv_id, depth, turns[1:depth] AS opening, depth = len(turns) AS is_end
    FROM (SELECT *, unnest(generate_series(0, len(turns))) AS depth FROM members)
),
nodes AS (
    SELECT opening, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           (count(*) - 1) * coalesce(length(opening[-1].text), 0) AS saved,
           sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (is_end), '')) AS ends_sha256
    FROM openings
    GROUP BY opening, depth
),
families AS (SELECT opening[1 : depth - 1] AS opening, count(*) AS children FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT opening[1:top] AS opening, count(*) FILTER (children IS NULL) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(generate_series(0, depth)) AS top FROM nodes LEFT JOIN families USING (opening))
    GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, coalesce(children, 0) AS n_children,
       n_leaves, saved_tokens, own.ends_sha256
FROM nodes own
JOIN subtrees USING (opening)
LEFT JOIN families USING (opening)
LEFT JOIN nodes parent ON parent.depth = own.depth - 1 AND parent.opening = own.opening[1 : own.depth - 1]
"""

SHARED_OPENINGS_SQL = (
    f"WITH members AS ({CONVERSATION_TURNS_SQL}) SELECT * FROM ({TRIE_NODES_SQL})"
)
