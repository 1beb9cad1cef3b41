-- uses: first_pitch_flag
SELECT * EXCLUDE (first_pitch) FROM first_pitch_flag WHERE first_pitch
