-- uses: resolved_pitches
SELECT pitch_name, stripped_name, count(*) AS pitch_rows FROM resolved_pitches GROUP BY ALL
