-- Every outing is worked out in full at each moment at which any of its pitches was fetched.
-- uses: season_pitches
WITH moments AS (
    SELECT
        pitcher, game_pk, fetched_at AS scope,
        row_number() OVER outing AS step, lead(fetched_at) OVER outing AS next_moment
    FROM (SELECT DISTINCT pitcher, game_pk, fetched_at FROM season_pitches)
    WHERE fetched_at IS NOT NULL
    WINDOW outing AS (PARTITION BY pitcher, game_pk ORDER BY fetched_at)
), taken AS (
    SELECT season_pitches.*, scope
    FROM season_pitches JOIN moments USING (pitcher, game_pk)
    WHERE fetched_at <= scope
), held AS (
    SELECT
        *,
        step - row_number() OVER (
            PARTITION BY pitcher, game_pk, at_bat_number, game_date, bucket, pitch_name ORDER BY step
        ) AS stretch
    FROM ${detail_rows} JOIN moments USING (pitcher, game_pk, scope)
), versions AS (
    SELECT
        pitcher, game_pk, at_bat_number, game_date, bucket, pitch_name,
        min(scope) AS valid_from, last(next_moment ORDER BY step) AS valid_to
    FROM held
    GROUP BY pitcher, game_pk, at_bat_number, game_date, bucket, pitch_name, stretch
)
SELECT
    v.*,
    CASE WHEN h.scope IS NOT NULL THEN 'revised' WHEN valid_to IS NOT NULL THEN 'withdrawn' END
        AS ended_by
FROM versions v
LEFT JOIN held h
  ON h.pitcher = v.pitcher AND h.game_pk = v.game_pk AND h.at_bat_number = v.at_bat_number
 AND h.scope = v.valid_to
