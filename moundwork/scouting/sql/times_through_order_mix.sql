-- uses: opening_pitches, plate_appearance_sequences
WITH meetings AS (
    SELECT
        pitcher, game_pk, at_bat_number,
        least(
            row_number() OVER (PARTITION BY pitcher, game_pk, batter ORDER BY at_bat_number), 3
        )::INT AS meeting
    FROM plate_appearance_sequences
    WHERE batter IS NOT NULL
)
SELECT
    pitcher, season, meeting, pitch_name,
    count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, season, meeting) AS share
FROM opening_pitches
JOIN meetings USING (pitcher, game_pk, at_bat_number)
GROUP BY pitcher, season, meeting, pitch_name
