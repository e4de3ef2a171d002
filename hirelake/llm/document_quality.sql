WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_zip(words, words[2:], words[3:], true)) AS three, unnest(range(len(words) - 2)) AS place
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(lower(line), '\PL+', '', 'g') AS letters,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
), marked AS (
    SELECT *, letters != ''
        AND count(DISTINCT doc_id) OVER (PARTITION BY source, letters) > 5 AS goes
    FROM lines
), by_lines AS (
    SELECT doc_id, count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
        count(*) FILTER (goes) AS n_removed_lines, sum(if(goes, size, 0))::BIGINT AS n_removed_words
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * n_removed_words <= 70 * n_words AS kept,
    100 * n_removed_words > 70 * n_words AS depleted, n_removed_lines, n_removed_words
FROM texts JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
