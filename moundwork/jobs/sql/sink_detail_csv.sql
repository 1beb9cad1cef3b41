-- uses: sort_detail
SELECT DISTINCT pitcher, 1::BIGINT AS record_number, 'game_pk,game_date,bucket,pitch_name' AS record
FROM sort_detail
UNION ALL
SELECT
    pitcher,
    "position" + 1,
    concat(
        game_pk, ',', game_date, ',', bucket, ',',
        CASE WHEN regexp_matches(pitch_name, '[,"\r\n]')
            THEN '"' || replace(pitch_name, '"', '""') || '"' ELSE pitch_name END
    )
FROM sort_detail
