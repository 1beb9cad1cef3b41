-- The listed pitchers' detail for the rows of `taken`.
-- uses: sequenced_rows
SELECT
    scope, pitcher, pitcher_name, game_pk, game_date, at_bat_number, bucket,
    resolved_name AS pitch_name
FROM sequenced_rows
JOIN roster USING (pitcher)
WHERE in_start AND bucket IS NOT NULL
