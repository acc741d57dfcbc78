-- The model-ready table of the whole feed.
-- uses: accepted_runs, horse_recent_form, horse_condition_rates, jockey_place_rates
SELECT race_id, race_date, horse_id, horse_name, jockey_id,
       age, distance_m, gate_number, carried_weight, horse_weight,
       weight_change, days_since_last, starts_last_180d, avg_finish_last3, top3_rate_last5,
       distance_top3_rate, surface_top3_rate, jockey_top3_rate,
       sex, surface, track_condition, finish_position
FROM accepted_runs
JOIN horse_recent_form USING (race_id, horse_id)
JOIN horse_condition_rates USING (race_id, horse_id)
JOIN jockey_place_rates USING (race_id, horse_id, jockey_id)
