-- uses: all_outing_rows
SELECT pitcher, game_pk, at_bat_number, inning, pa_order, leadoff FROM all_outing_rows WHERE fresh
