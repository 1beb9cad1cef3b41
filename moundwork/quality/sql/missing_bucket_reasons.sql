-- uses: listed_start_rows
WITH wanted AS (
    SELECT *, unnest([
        {label: 'Batter_1', at_inning: 1, place: 1},
        {label: 'Batter_2', at_inning: 1, place: 2},
        {label: 'Batter_3', at_inning: 1, place: 3},
        {label: 'Inning_2_leadoff', at_inning: 2, place: 1},
        {label: 'Inning_3_leadoff', at_inning: 3, place: 1}
    ], recursive := true)
    FROM listed_start_rows
)
SELECT
    pitcher, game_pk,
    min(game_date) AS game_date,
    label AS bucket,
    CASE bool_or(first_pitch) FILTER (inning = at_inning AND pa_order = place)
        WHEN true THEN 'count_not_fresh'
        WHEN false THEN 'unnamed'
        ELSE 'not_faced'
    END AS reason
FROM wanted
GROUP BY pitcher, game_pk, label
HAVING count(*) FILTER (wanted.bucket = label) = 0
