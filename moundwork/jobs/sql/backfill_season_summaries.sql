-- uses: placed_pitches
WITH taken AS (
    SELECT *, {season: year(game_date)::INT, game_type: game_type} AS scope
    FROM placed_pitches
    WHERE game_type IS NOT NULL
)
SELECT scope.season, scope.game_type, pitcher, bucket, pitch_name, count, pct FROM ${summary_rows}
