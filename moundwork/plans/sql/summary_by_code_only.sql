-- uses: season_pitches
WITH taken AS (
    SELECT
        * REPLACE (pitch_type AS pitch_name, coalesce(full_name, pitch_type) AS resolved_name),
        0 AS scope
    FROM season_pitches
)
SELECT * EXCLUDE (scope) FROM ${summary_rows}
