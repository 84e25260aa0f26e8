WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), phrases AS (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT lang, size, unnest(
            [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
        ) AS phrase
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS words
    FROM phrases
    WHERE size >= 2 AND f >= 30
), weakest AS (
    SELECT c.lang, c.size, c.phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN phrases head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN phrases tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer
    WHERE longer.lang = weakest.lang AND longer.size > weakest.size
        AND 100 * longer.a >= 80 * weakest.a
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
)
QUALIFY rank <= 2000
