-- For every feed line, whether it is accepted or why not.
-- uses: clean_results
SELECT source_row, race_id, horse_id,
       CASE WHEN racecourse IS NULL OR horse_id IS NULL OR jockey_id IS NULL THEN 'missing_identifier'
            WHEN race_date IS NULL THEN 'bad_date'
            WHEN race_id IS NULL THEN 'bad_race_key'
            WHEN count(jockey_id) OVER (PARTITION BY race_id, horse_id) > 1 THEN 'duplicate_runner'
            WHEN NOT valid_result THEN 'no_result'
            WHEN horse_name IS NULL THEN 'missing_name'
            ELSE 'accepted' END AS verdict
FROM clean_results
