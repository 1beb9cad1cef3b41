-- uses: first_pitch_summary
SELECT pitcher, bucket, pitch_name, count FROM first_pitch_summary
