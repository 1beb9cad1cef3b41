-- uses: resolved_pitches
WITH counted AS (
    SELECT DISTINCT game_pk, at_bat_number, game_date, resolved_name
    FROM resolved_pitches
    WHERE game_type = 'R' AND balls = 0 AND strikes = 0 AND game_pk IS NOT NULL
      AND game_date IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_name IS NOT NULL
      AND resolved_name IS NOT NULL
), windowed AS (
    SELECT game_date - unnest(range(28))::INT AS window_start, resolved_name FROM counted
)
SELECT
    window_start,
    resolved_name AS pitch_name,
    count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM windowed
WHERE isodow(window_start) = 1
GROUP BY window_start, resolved_name
