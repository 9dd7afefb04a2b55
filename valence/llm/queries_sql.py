"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT links.other, reached FROM reach JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWER("coalesce(text, '')")} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

NEAR_COPIES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT other, reached FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# Omits formatted_chars, which depends on the chat template.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS spoken,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256
FROM joined
"""

SPELLING_VARIANTS_SQL = rf"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM documents, unnest(regexp_extract_all({_LOWER("text")}, '[a-z\xC0-\xFF]+')) AS runs(word)
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS MATERIALIZED (
    SELECT word, left(word, place) AS head, word[place + 2:] AS tail
    FROM words, unnest(range(length(word))) AS places(place)
), pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (head, tail) WHERE a.word <> b.word
    UNION SELECT word, head || tail FROM gaps
    UNION SELECT head || tail, word FROM gaps
), near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
        max(n) AS best_n
    FROM pairs JOIN words ON words.word = other GROUP BY ALL
), forms AS MATERIALIZED (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM roots JOIN forms ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
