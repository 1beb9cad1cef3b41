-- uses: first_pitch_summary
SELECT * FROM first_pitch_summary
