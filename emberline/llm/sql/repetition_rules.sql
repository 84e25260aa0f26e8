WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM placed
), ngrams AS (
    SELECT doc_id, n, place, place > min(place) OVER alike AS later
    FROM (SELECT *, unnest([3, 5, 6, 7, 8, 9, 10]) AS n FROM ahead)
    WHERE len(run) >= n
    WINDOW alike AS (PARTITION BY doc_id, array_to_string(run[:n], ' '))
    QUALIFY count(*) OVER alike > 1
), covered AS (
    SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place
    FROM ngrams WHERE later OR n = 3
), repeats AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS repeat_words,
        list({'n': n, 'chars': length(word)}) AS marks
    FROM covered JOIN placed USING (doc_id, place)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, sum(times - 1) AS dup_lines,
        sum((times - 1) * length(line)) / sum(times * length(line)) AS line_share
    FROM (
        SELECT doc_id, line, count(*) AS times
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        GROUP BY ALL
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0)::BIGINT AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        coalesce(line_share, 0) AS line_coverage, marks
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
), shares AS (
    SELECT * EXCLUDE (marks), [
        coalesce(list_sum([m.chars FOR m IN marks IF m.n = size]), 0) / greatest(word_chars, 1)
        FOR size IN range(1, 11)
    ] AS share
    FROM measured
), judged AS (
    SELECT *, [rule FOR rule IN [
        if(n_words < 50, 'min_words', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repeat_words', NULL),
        if(line_coverage > 0.2, 'line_coverage', NULL),
        if(share[5] > 0.15, 'ngram_coverage_5', NULL),
        if(share[6] > 0.14, 'ngram_coverage_6', NULL),
        if(share[7] > 0.13, 'ngram_coverage_7', NULL),
        if(share[8] > 0.12, 'ngram_coverage_8', NULL),
        if(share[9] > 0.11, 'ngram_coverage_9', NULL),
        if(share[10] > 0.10, 'ngram_coverage_10', NULL)
    ] IF rule IS NOT NULL] AS failed_rules
    FROM shares
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept, failed_rules, line_coverage,
    share[5] AS ngram_coverage_5, share[6] AS ngram_coverage_6, share[7] AS ngram_coverage_7,
    share[8] AS ngram_coverage_8, share[9] AS ngram_coverage_9, share[10] AS ngram_coverage_10
FROM judged
