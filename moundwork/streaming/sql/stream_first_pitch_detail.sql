-- uses: first_pitch_detail
SELECT * FROM first_pitch_detail
