-- uses: listed_start_rows
WITH labelled AS (
    SELECT rule_set, pitcher, resolved_name, arg_min(bucket_label, rule_id) AS label
    FROM listed_start_rows
    JOIN bucket_rules
      ON inning BETWEEN coalesce(inning_min, inning) AND coalesce(inning_max, inning)
     AND pa_order BETWEEN coalesce(pa_order_min, pa_order) AND coalesce(pa_order_max, pa_order)
     AND slot_seq = coalesce(slot_wanted, slot_seq)
    WHERE fresh AND resolved_name IS NOT NULL
    GROUP BY rule_set, pitcher, game_pk, at_bat_number, resolved_name
)
SELECT
    rule_set, pitcher, label AS bucket, resolved_name AS pitch_name,
    count(*) AS count,
    round_even(
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY rule_set, pitcher, label) * 100 * 10, 0
    ) / 10 AS pct
FROM labelled
GROUP BY rule_set, pitcher, label, resolved_name
