-- Each document's repetition measures, from five-word windows instead of a suffix array.
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS run
    FROM placed
    QUALIFY len(run) = 5
), repeated AS (
    SELECT doc_id, place, min(place) OVER alike AS kind
    FROM windows
    WINDOW alike AS (PARTITION BY doc_id, run)
    QUALIFY count(*) OVER alike > 1
), covered AS (
    SELECT doc_id, count(*) AS n_repeat_words, sum(length(word)) AS repeat_chars
    FROM placed SEMI JOIN (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
), echoes AS (
    -- Equal windows at one distance from each other, in consecutive places, make up one longer repeat.
    SELECT
        doc_id,
        other.place - one.place AS distance,
        one.place - row_number() OVER (PARTITION BY doc_id, other.place - one.place ORDER BY one.place) AS stretch
    FROM repeated AS one JOIN repeated AS other USING (doc_id, kind)
    WHERE one.place < other.place
), longest AS (
    SELECT doc_id, max(n_windows) + 4 AS longest_repeat
    FROM (SELECT doc_id, count(*) AS n_windows FROM echoes GROUP BY doc_id, distance, stretch)
    GROUP BY doc_id
), measures AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(repeat_chars, 0)::BIGINT AS repeat_chars,
        coalesce(longest_repeat, 0) AS longest_repeat
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
)
SELECT
    * EXCLUDE (repeat_chars, longest_repeat),
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * repeat_chars <= 15 * word_chars AND longest_repeat <= 100 AS kept,
    repeat_chars,
    longest_repeat
FROM measures
