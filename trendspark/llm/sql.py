"""DuckDB reference implementations of selected corpus queries. Suitable for small tables only."""

_COMPONENTS_CTE = """
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT links.node, reach.other FROM links JOIN reach ON links.other = reach.node WHERE reach.other < links.node
),
components AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
nodes AS (
    SELECT doc_id AS node, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.node, shared.other
    FROM shared JOIN nodes a ON a.node = shared.node JOIN nodes b ON b.node = shared.other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),{_COMPONENTS_CTE}
SELECT node AS doc_id, n_shingles, component_id, node = component_id AS kept FROM nodes JOIN components USING (node)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS dimension
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b USING (label, dimension)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),{_COMPONENTS_CTE}
SELECT node AS vec_id, count(other) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node)
GROUP BY node, component_id
"""

LANGUAGE_MODEL_SCORES = r"""
WITH RECURSIVE checksums(doc_id, bit, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bit + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> (bit % 8)) & 1))
    FROM checksums WHERE bit < 8 * length(doc_id::VARCHAR)
),
texts AS (
    -- No word holds a space, so the two marks cannot be mistaken for words.
    SELECT doc_id, xor(crc, 4294967295) % 5 = 1 AS held_out,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) || [' end'] AS words
    FROM documents JOIN checksums USING (doc_id) WHERE bit = 8 * length(doc_id::VARCHAR)
),
tokens AS MATERIALIZED (
    SELECT doc_id, held_out, lag(word, 2, ' start') OVER w AS first, lag(word, 1, ' start') OVER w AS second, word
    FROM (SELECT doc_id, held_out, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
training AS (SELECT * FROM tokens WHERE NOT held_out),
counts AS MATERIALIZED (
    SELECT 3 AS n, first || chr(10) || second AS context, word, count(*) AS c FROM training GROUP BY ALL
    UNION ALL SELECT 2, second, word, count(DISTINCT first) FROM training GROUP BY ALL
    UNION ALL SELECT 1, '', word, count(DISTINCT second) FROM training GROUP BY ALL
),
estimates AS (
    SELECT n, t, [k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k] FOR k IN [1, 2, 3]] AS d
    FROM (SELECT n, [count_if(c = 1), count_if(c = 2), count_if(c = 3), count_if(c = 4)] AS t FROM counts GROUP BY n)
),
discounted AS MATERIALIZED (
    SELECT counts.*, if(list_min(t) > 0 AND list_min(d) > 0, d, [0.5, 1, 1.5])[least(c, 3)] AS discount
    FROM counts JOIN estimates USING (n)
),
contexts AS (SELECT n, context, sum(c) AS total, sum(discount) AS set_aside FROM discounted GROUP BY ALL),
frequencies AS (SELECT word, count(*) AS seen FROM training GROUP BY word),
sizes AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_types FROM frequencies),
asked AS (
    SELECT DISTINCT first, second, word, unnest([1, 2, 3]) AS n,
                    unnest(['', second, first || chr(10) || second]) AS context
    FROM tokens
),
terms AS (
    SELECT first, second, word, list(coalesce((c - discount) / total, 0) ORDER BY n) AS own,
           list(coalesce(set_aside / total, 1) ORDER BY n) AS passed
    FROM asked LEFT JOIN contexts USING (n, context) LEFT JOIN discounted USING (n, context, word)
    GROUP BY first, second, word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (n_types + 1)))) AS base_score,
       sum(log10(own[3] + passed[3] * (own[2] + passed[2] * (own[1] + passed[1] / (n_types + 1))))) AS score,
       pow(10, -score / n_tokens) AS perplexity
FROM tokens JOIN terms USING (first, second, word) LEFT JOIN frequencies USING (word), sizes
GROUP BY doc_id, held_out, train_tokens
"""
