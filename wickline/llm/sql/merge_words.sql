-- The token ids of each word, from one row per byte. Every step contracts each word's leftmost pair of the
-- lowest rank. A row also carries the token that follows it, so no step has to sort.
WITH RECURSIVE tokens (word, place, token, following, is_final) AS (
    SELECT word, place, token, following, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN place > best.at_place THEN place - 1 ELSE place END,
        CASE WHEN place = best.at_place + 1 THEN best.rank ELSE token END,
        CASE WHEN place = best.at_place - 1 THEN best.rank ELSE following END,
        best.rank IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS rank, (choice & 4294967295)::INTEGER AS at_place
        FROM (
            SELECT word, min((rank::BIGINT << 32) + place) AS choice
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT is_final
            GROUP BY word
        )
    ) AS best USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM best.at_place
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
