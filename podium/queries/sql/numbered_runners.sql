-- The model-ready rows that have a race number, with the rank of their slot in time.
SELECT *, dense_rank() OVER (ORDER BY race_date, regexp_extract(race_id, '_([0-9]+)$', 1)::HUGEINT)
              AS slot
FROM runner_features
WHERE regexp_matches(race_id, '_[0-9]+$')
