-- Each race's newest draft without headings if it is usable, else a note to use the local text.
-- uses: screen_explanations
WITH newest AS (
    SELECT race_id, draft_id, verdict = 'accepted' AS usable,
           [line FOR line IN regexp_split_to_array(response_text, '\r\n|\n|\r')
            IF NOT regexp_matches(line, '^[\pZ\x09-\x0d\x85]*#')] AS lines
    FROM explanation_drafts JOIN screen_explanations USING (draft_id, race_id)
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY requested_at DESC, draft_id DESC) = 1
)
SELECT race_id, draft_id, if(usable, 'service', 'local') AS source,
       CASE WHEN usable THEN regexp_replace(coalesce(array_to_string(lines, chr(10)), ''),
                                            '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
       END AS body
FROM (SELECT DISTINCT race_id FROM race_predictions) LEFT JOIN newest USING (race_id)
