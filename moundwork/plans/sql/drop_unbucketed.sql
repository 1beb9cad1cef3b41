-- uses: listed_start_rows
SELECT pitcher, game_pk, at_bat_number, pitch_number, balls, strikes, pitch_type, pitch_name, bucket
FROM listed_start_rows
WHERE bucket IS NOT NULL
