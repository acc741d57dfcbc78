-- Every horse's and jockey's record after all accepted runs.
-- uses: accepted_runs
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY horse_id ORDER BY slot DESC, racecourse DESC,
                                 meeting_round DESC, meeting_day DESC) AS back
    FROM accepted_runs
)
SELECT 'horse' AS kind, horse_id AS entity_id, count(*) AS run_count,
       sum(top3)::BIGINT AS top3_count, avg(top3) AS top3_rate, max(race_date) AS last_race_date,
       list(finish_position ORDER BY back DESC) FILTER (back <= 5) AS last_finishes,
       max(horse_weight) FILTER (back = 1) AS last_weight
FROM runs GROUP BY horse_id
UNION ALL
SELECT 'jockey', jockey_id, count(*), sum(top3)::BIGINT, avg(top3), max(race_date), NULL, NULL
FROM runs GROUP BY jockey_id
