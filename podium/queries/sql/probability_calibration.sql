-- Estimated against actual top-3 rates of every trial, in ten probability bands.
-- uses: usable_scores
WITH bands AS (
    SELECT experiment, model, version, fold,
           len([cut FOR cut IN range(1, 10) IF cut::DOUBLE / 10 <= top3_probability])::INT AS band,
           count(*) AS runner_count,
           avg(top3_probability) AS mean_probability,
           avg(positive::INT) AS top3_rate
    FROM usable_scores
    GROUP BY ALL
)
SELECT *, sum(runner_count * abs(mean_probability - top3_rate)) OVER trial
              / sum(runner_count) OVER trial AS calibration_error
FROM bands
WINDOW trial AS (PARTITION BY experiment, model, version, fold)
