-- uses: first_pitch_detail, sort_summary
SELECT DISTINCT pitcher, 1::BIGINT AS record_number, 'bucket,pitch_name,count,pct' AS record
FROM first_pitch_detail
UNION ALL
SELECT
    pitcher,
    "position" + 1,
    concat(
        bucket, ',',
        CASE WHEN regexp_matches(pitch_name, '[,"\r\n]')
            THEN '"' || replace(pitch_name, '"', '""') || '"' ELSE pitch_name END,
        ',', count, ',', printf('%.1f', pct)
    )
FROM sort_summary
