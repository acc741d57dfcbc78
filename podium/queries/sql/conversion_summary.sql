-- What converting the whole feed takes in, keeps and leaves missing.
-- uses: model_ready
SELECT (SELECT count(DISTINCT source_row) FROM race_results) AS input_rows,
       count(*) AS valid_rows,
       (SELECT count(DISTINCT source_row) FROM race_results) - count(*) AS excluded_rows,
       min(race_date) AS race_date_min, max(race_date) AS race_date_max,
       count(DISTINCT horse_id) AS horse_count, count(DISTINCT jockey_id) AS jockey_count,
       count(*) - count(COLUMNS(* EXCLUDE (race_id, race_date, horse_id, horse_name, jockey_id,
                                           finish_position))) AS "missing_\0"
FROM model_ready
