-- uses: response_records
WITH shapes AS (
    SELECT
        response_id,
        count(*) - 1 AS records,
        arg_min(fields, line_number) AS header,
        bool_or(unclosed) OR min(len(fields)) <> max(len(fields)) AS broken
    FROM response_records
    GROUP BY response_id
), judged AS (
    SELECT
        *,
        CASE
            WHEN records IS NULL THEN 'empty'
            WHEN broken OR NOT list_has_all(header, [
                'game_pk', 'game_date', 'game_type', 'inning', 'inning_topbot', 'at_bat_number',
                'pitch_number', 'balls', 'strikes', 'pitch_type'
            ]) THEN 'unparseable'
            ELSE 'ok'
        END AS status
    FROM feed_responses
    LEFT JOIN shapes USING (response_id)
)
SELECT
    response_id, pitcher, run_date, attempt, status,
    CASE WHEN status = 'ok' THEN records END AS data_rows,
    CASE WHEN status = 'ok' THEN list_contains(header, 'pitch_name') END AS has_pitch_name,
    status = 'ok' AND row_number() OVER (
        PARTITION BY pitcher, run_date, status ORDER BY attempt, response_id
    ) = 1 AS used
FROM judged
