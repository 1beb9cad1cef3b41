SELECT
    game_pk, at_bat_number, pitch_number,
    count(*) AS copies,
    count(DISTINCT (
        pitcher, game_date, game_type, inning, inning_topbot, balls, strikes, pitch_type, pitch_name
    )) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [pitcher]) > 1 THEN 'pitcher' END,
        CASE WHEN count(DISTINCT [game_date]) > 1 THEN 'game_date' END,
        CASE WHEN count(DISTINCT [game_type]) > 1 THEN 'game_type' END,
        CASE WHEN count(DISTINCT [inning]) > 1 THEN 'inning' END,
        CASE WHEN count(DISTINCT [inning_topbot]) > 1 THEN 'inning_topbot' END,
        CASE WHEN count(DISTINCT [balls]) > 1 THEN 'balls' END,
        CASE WHEN count(DISTINCT [strikes]) > 1 THEN 'strikes' END,
        CASE WHEN count(DISTINCT [pitch_type]) > 1 THEN 'pitch_type' END,
        CASE WHEN count(DISTINCT [pitch_name]) > 1 THEN 'pitch_name' END
    ) AS differing_columns,
    min(fetched_at) AS first_fetched,
    max(fetched_at) AS last_fetched
FROM pitches
WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
GROUP BY game_pk, at_bat_number, pitch_number
HAVING count(*) > 1
