-- uses: season_pitches
WITH taken AS (SELECT *, 0 AS scope FROM season_pitches)
SELECT * EXCLUDE (scope) FROM ${detail_rows}
