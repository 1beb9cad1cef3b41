-- uses: plate_appearance_sequences
WITH counts AS (
    SELECT year(game_date)::INT AS season, pitch_sequence, count(*) AS estimated_count
    FROM plate_appearance_sequences
    WHERE pitch_count >= 2
    GROUP BY ALL
)
SELECT *, (sum(estimated_count) OVER (PARTITION BY season))::BIGINT AS appearances
FROM counts
QUALIFY estimated_count >= 0.002 * appearances
