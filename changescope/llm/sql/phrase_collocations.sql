WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
),
starts AS (
    SELECT lang, unnest([words[start:start + 4] FOR start IN range(1, len(words) + 1)]) AS following
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
frequent AS (
    SELECT lang, following[1:width] AS words, count(*) AS f
    FROM starts, range(1, 6) AS widths(width)
    WHERE width <= len(following)
    GROUP BY ALL
    HAVING count(*) >= 100
),
absorbed AS (
    SELECT DISTINCT lang, words[start:finish] AS words, f
    FROM frequent, range(1, 6) AS a(start), range(1, 6) AS b(finish)
    WHERE start < finish AND finish <= len(words) AND finish - start + 1 < len(words)
),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN absorbed USING (lang, words, f)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
           CAST(1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f) AS BIGINT) AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
