-- uses: first_pitch_detail
SELECT pitcher, game_pk, game_date, bucket, pitch_name FROM first_pitch_detail
