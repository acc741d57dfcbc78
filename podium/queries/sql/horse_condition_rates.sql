-- Each horse's earlier top-3 rate at the same distance and on the same surface.
-- uses: accepted_runs
SELECT run.race_id, run.horse_id,
       avg(past.top3) FILTER (past.distance_m = run.distance_m) AS distance_top3_rate,
       avg(past.top3) FILTER (past.surface = run.surface) AS surface_top3_rate
FROM accepted_runs run
LEFT JOIN accepted_runs past ON past.horse_id = run.horse_id AND past.slot < run.slot
GROUP BY ALL
