-- uses: opening_pitches
WITH met AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY pitcher, batter ORDER BY game_date DESC, game_pk DESC, at_bat_number DESC
        ) AS age,
        count(*) OVER (PARTITION BY pitcher, batter, pitch_name) AS thrown
    FROM opening_pitches
    SEMI JOIN roster USING (pitcher)
    WHERE batter IS NOT NULL
)
SELECT
    pitcher, batter,
    count(*) AS openers,
    count(DISTINCT game_pk) AS games,
    max(game_date) AS last_date,
    first(pitch_name ORDER BY thrown DESC, age) AS top_pitch,
    max(thrown) AS top_count,
    string_agg(pitch_name, '|' ORDER BY age) FILTER (age <= 3) AS last_three
FROM met
GROUP BY ALL
