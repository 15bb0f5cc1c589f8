-- The same ids as merge_words.sql gives, for words so long that one contraction per step would take hours.
-- A pair is contracted as soon as none of a lower rank lies within $reach, the length of the longest token,
-- since nothing further off can claim its tokens first. In a run of equal pairs, every second one from the left is.
WITH RECURSIVE tokens (word, place, token, is_final) AS (
    SELECT word, place::BIGINT, token, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, token, row_number() OVER along AS place, lead(token) OVER along AS following
            FROM tokens
            WHERE NOT is_final
            WINDOW along AS (PARTITION BY word ORDER BY tokens.place)
        ), ranked AS (
            SELECT
                word, place, token, rank,
                rank = min(rank) OVER (along ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING) AS is_lowest,
                rank IS DISTINCT FROM lag(rank) OVER along AS starts_run
            FROM pairs LEFT JOIN merges USING (token, following)
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ), runs AS (
            SELECT
                word, place, token, rank, is_lowest,
                last_value(CASE WHEN starts_run THEN IF(is_lowest, place, 0) END IGNORE NULLS) OVER along AS run_start
            FROM ranked
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ), chosen AS (
            SELECT *, coalesce(is_lowest AND run_start > 0 AND (place - run_start) % 2 = 0, false) AS contracts
            FROM runs
        )
        SELECT word, place, IF(contracts, rank, token), count(rank) OVER (PARTITION BY word) = 0
        FROM chosen
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
