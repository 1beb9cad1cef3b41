-- uses: all_outing_rows
SELECT pitcher, game_pk, at_bat_number, max(slot_seq) AS slot_seq
FROM all_outing_rows
GROUP BY ALL
