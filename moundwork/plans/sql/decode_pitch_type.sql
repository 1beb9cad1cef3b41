-- uses: resolved_pitches
SELECT pitch_type, coalesce(full_name, pitch_type) AS decoded_name, count(*) AS pitch_rows
FROM resolved_pitches
GROUP BY ALL
