-- uses: listed_start_rows
SELECT pitcher, game_pk, at_bat_number, inning, pa_order, slot_seq, balls, strikes, bucket
FROM listed_start_rows
WHERE first_pitch
