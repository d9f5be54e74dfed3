"""Brute-force reference SQL for the corpus queries that can be expressed in DuckDB."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# Builds the prefix trie from `spoken`, which has one row per conversation with its list of `turns`.
TRIE_OF_SPOKEN = """
prefixes AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends
    FROM spoken, unnest(range(len(turns) + 1)) AS depths(depth)),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           (count(*) - 1) * coalesce(length(prefix[-1].text), 0) AS saved,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends) AS ends
    FROM prefixes GROUP BY prefix, depth),
families AS (
    SELECT node.*,
           (SELECT conv_id FROM nodes parent
            WHERE node.depth > 0 AND parent.prefix = node.prefix[:node.depth - 1])
               AS parent_conv_id,
           (SELECT count(*) FROM nodes child
            WHERE child.depth > 0 AND child.prefix[:child.depth - 1] = node.prefix) AS n_children
    FROM nodes node),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           sum(saved)::BIGINT AS saved_tokens
    FROM families, unnest(range(depth + 1)) AS tops(top) GROUP BY 1)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(ends, '')) AS ends_sha256
FROM families JOIN subtrees USING (prefix)
"""

CONVERSATION_PREFIXES = f"""
WITH spoken AS (
    SELECT conv_id,
           list({{'role': coalesce(role, ''), 'text': coalesce(text, '')}}
                ORDER BY turn NULLS FIRST) AS turns
    FROM conversations GROUP BY conv_id),
{TRIE_OF_SPOKEN}
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') != failed AS went_earlier
    FROM verdicts, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (NOT fails AND NOT went_earlier) AS kept,
           count(*) FILTER (fails AND NOT went_earlier) AS removed,
           count(*) FILTER (fails AND went_earlier) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT went_earlier AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT went_earlier AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""

URL_VERDICTS = r"""
WITH
rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
judged AS (
    SELECT urls.*, rules.host || rules.path AS rule, verdict,
           regexp_matches(urls.host, '(^|[.-])(bets|betting|casino|poker|porn|spam|viagra|xxx)[.-]')
           OR regexp_matches(urls.path, '^/(cgi-bin/|wp-admin/|wp-login\.php)|\.(apk|exe|iso|zip)$')
           AS looks_like_junk
    FROM urls LEFT JOIN rules
      ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(looks_like_junk, 'block', 'allow')) AS verdict,
       rule IS NULL AND looks_like_junk AS is_junk
FROM judged
"""
