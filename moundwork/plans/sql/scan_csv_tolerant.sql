-- uses: classify_feed_responses
WITH bound AS (
    SELECT
        run_date, pitcher, has_pitch_name,
        list_transform(
            ['game_pk', 'inning', 'at_bat_number', 'pitch_number', 'balls', 'strikes'],
            lambda name: regexp_extract(
                r.fields[list_position(h.fields, name)], '^(-?[0-9]+)(\.0+)?$', 1
            )
        ) AS numbers,
        list_transform(
            ['game_date', 'game_type', 'inning_topbot', 'pitch_type', 'pitch_name'],
            lambda name: r.fields[list_position(h.fields, name)]
        ) AS texts
    FROM classify_feed_responses
    JOIN response_records h USING (response_id)
    JOIN response_records r USING (response_id)
    WHERE used AND h.line_number = 1 AND r.line_number > 1
), parsed AS (
    SELECT
        run_date,
        pitcher,
        try_cast(numbers[1] AS BIGINT) AS game_pk,
        try_cast(regexp_extract(texts[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS game_date,
        texts[2] AS game_type,
        try_cast(numbers[2] AS INT) AS inning,
        texts[3] AS inning_topbot,
        try_cast(numbers[3] AS INT) AS at_bat_number,
        try_cast(numbers[4] AS INT) AS pitch_number,
        try_cast(numbers[5] AS INT) AS balls,
        try_cast(numbers[6] AS INT) AS strikes,
        texts[4] AS pitch_type,
        CASE WHEN has_pitch_name THEN texts[5] ELSE coalesce(full_name, texts[4]) END AS pitch_name
    FROM bound
    LEFT JOIN pitch_codes ON pitch_codes.pitch_type = texts[4]
)
SELECT *
FROM parsed
WHERE game_date BETWEEN DATE '2026-03-01' AND DATE '2026-12-31' AND game_pk IS NOT NULL
  AND inning IS NOT NULL AND inning_topbot IS NOT NULL AND at_bat_number IS NOT NULL
