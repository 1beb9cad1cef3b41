-- The sequenced pitch rows of the listed pitchers' starts in the default season.
-- uses: season_pitches
WITH taken AS (SELECT *, 0 AS scope FROM season_pitches SEMI JOIN roster USING (pitcher))
SELECT * FROM ${sequenced_rows} WHERE in_start
