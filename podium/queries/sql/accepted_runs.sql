-- The cleaned lines that enter the model-ready table and its history.
-- uses: clean_results, triage_results
SELECT *, (finish_position <= 3)::INTEGER AS top3, epoch(race_date) + race_number AS slot
FROM clean_results
WHERE source_row IN (SELECT source_row FROM triage_results WHERE verdict = 'accepted')
