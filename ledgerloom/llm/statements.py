"""Brute-force DuckDB SQL reference queries used to independently verify the corpus reports."""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_AT_SPACES = rf"regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+')"
_WORDS_AT_PUNCTUATION = (
    rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_AT_SPACES} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

LANGUAGE_MODEL_SCORES = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_AT_SPACES} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT *, lag(word) OVER in_text || ' ' || word AS bigram,
        lag(word, 2) OVER in_text || ' ' || lag(word) OVER in_text || ' ' || word AS trigram
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS ones,
        count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS twos,
        count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS threes
    FROM grams
),
scored AS (
    SELECT doc_id, ones = 0 AS is_unknown,
        least(place, 3) - sign(ones) - sign(twos) - sign(threes) AS backoffs,
        CASE
            WHEN threes > 0 THEN threes / lag(twos) OVER in_text
            WHEN twos > 0 THEN twos / lag(ones) OVER in_text
            WHEN ones > 0 THEN ones / total
            ELSE 1 / (total + 1)
        END AS frequency
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
summed AS (
    SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
        coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
        coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM summed
"""

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_AT_PUNCTUATION} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_AT_PUNCTUATION} AS words FROM benchmark),
text_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
item_words AS (
    SELECT item, least(len(words), 13) AS shortest, unnest(words) AS word, generate_subscripts(words, 1) AS item_place
    FROM items
),
equal_words AS (
    SELECT doc_id, item, shortest, place, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY doc_id, item, place - item_place ORDER BY place) AS run
    FROM text_words JOIN item_words USING (word)
),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, item, shift, run) AS run_length
    FROM equal_words QUALIFY run_length >= shortest
),
summed AS (
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        coalesce(max(run_length), 0) AS longest_match
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT * EXCLUDE (longest_match), n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, longest_match FROM summed
"""

HIGHEST_INNER_PRODUCTS = """
WITH
vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, r.vec_id,
        coalesce(list_sum(list_transform(q.steps, lambda x, i: x * r.steps[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

BENCHMARK_SEARCH = f"""
WITH
text_terms AS (SELECT doc_id, unnest({_WORDS_AT_PUNCTUATION}) AS term FROM documents),
item_terms AS (SELECT item_id, unnest({_WORDS_AT_PUNCTUATION}) AS term FROM (SELECT DISTINCT * FROM benchmark)),
totals AS (SELECT count(DISTINCT doc_id) AS texts, count(*) AS terms FROM text_terms),
frequencies AS (SELECT doc_id, term, count(*) AS tf FROM text_terms GROUP BY ALL),
norms AS (
    SELECT doc_id, 25 + 75 * count(*) * texts // terms AS m FROM text_terms, totals GROUP BY doc_id, texts, terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * texts + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies, totals GROUP BY term, texts
),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN frequencies USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
