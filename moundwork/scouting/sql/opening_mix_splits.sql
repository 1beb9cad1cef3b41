-- uses: opening_pitches
WITH spread AS (
    SELECT
        pitcher, season, pitch_name,
        unnest(['all', 'stand', 'half', 'outs', 'month']) AS split,
        unnest(['all', stand, inning_topbot, outs_when_up::VARCHAR, strftime(game_date, '%Y-%m')])
            AS given
    FROM opening_pitches
), counts AS (
    SELECT
        pitcher, season, split, coalesce(given, 'unknown') AS split_value, pitch_name,
        count(*) AS count
    FROM spread
    GROUP BY ALL
)
SELECT *, count / sum(count) OVER (PARTITION BY pitcher, season, split, split_value) AS share
FROM counts
