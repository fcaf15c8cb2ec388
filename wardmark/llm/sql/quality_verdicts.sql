WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT n, unnest(range(len(words) - 2)) AS start,
        unnest(list_zip(words[:-3], words[2:-2], words[3:])) AS content
    FROM texts WHERE len(words) > 2
), repeats AS (
    SELECT n, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, content) > 1), range(3) steps(step) GROUP BY n
), text_lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT n, source, hash(doc_id, body) AS document, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
), spread AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normal) > 5 AS frequent
    FROM text_lines
), per_text AS (
    SELECT n, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (frequent) AS removed_lines,
        sum(len(words)) FILTER (frequent) AS removed_words
    FROM spread GROUP BY n
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_removed_lines,
        coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (n) LEFT JOIN per_text USING (n)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * n_removed_words <= n_words AS kept,
    n_removed_lines, n_removed_words, 2 * n_removed_words > n_words AS depleted
FROM counted
