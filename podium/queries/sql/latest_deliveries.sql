-- Each runner's latest line.
-- uses: clean_results
SELECT race_id, horse_id, source_row, race_date, jockey_id, horse_weight, finish_position,
       valid_result
FROM clean_results
JOIN (SELECT DISTINCT source_row, received_at FROM race_results) USING (source_row)
WHERE race_id IS NOT NULL AND horse_id IS NOT NULL AND jockey_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, horse_id
                           ORDER BY received_at DESC, source_row DESC) = 1
