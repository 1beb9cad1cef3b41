-- uses: first_pitch_detail
WITH named AS (
    SELECT * FROM first_pitch_detail WHERE pitch_name IS NOT NULL
), guessed AS (
    SELECT
        *,
        (
            SELECT h.pitch_name FROM named h
            WHERE h.game_date < d.game_date AND h.pitcher = d.pitcher AND h.bucket = d.bucket
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) AS bucket_guess,
        (
            SELECT h.pitch_name FROM named h
            WHERE h.game_date < d.game_date AND h.pitcher = d.pitcher
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) AS pitcher_guess,
        (
            SELECT h.pitch_name FROM named h
            WHERE h.game_date < d.game_date AND h.bucket = d.bucket
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ) AS league_guess
    FROM named d
)
SELECT
    bucket,
    date_trunc('month', game_date)::DATE AS month,
    count(*) AS openers,
    count(bucket_guess) AS scored,
    count(bucket_guess) FILTER (pitch_name = bucket_guess) AS bucket_hits,
    count(bucket_guess) FILTER (pitch_name = pitcher_guess) AS pitcher_hits,
    count(bucket_guess) FILTER (pitch_name = league_guess) AS league_hits
FROM guessed
GROUP BY ALL
