-- uses: opening_pitches, plate_appearance_sequences
WITH counts AS (
    SELECT
        a.pitcher,
        a.pitch_name AS previous_pitch,
        coalesce(pa_result IN ('single', 'double', 'triple', 'home_run'), false) AS after_hit,
        b.pitch_name AS next_pitch,
        count(*) AS count
    FROM opening_pitches a
    LEFT JOIN plate_appearance_sequences USING (pitcher, game_pk, at_bat_number)
    JOIN opening_pitches b
      ON b.pitcher = a.pitcher AND b.game_pk = a.game_pk
     AND b.at_bat_number = a.at_bat_number::BIGINT + 1
    GROUP BY ALL
)
SELECT *, count / sum(count) OVER (PARTITION BY pitcher, previous_pitch, after_hit) AS share
FROM counts
