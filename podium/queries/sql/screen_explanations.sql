-- Whether each service-written draft is usable, and the prohibited terms in it.
WITH searched AS (
    SELECT DISTINCT draft_id, race_id, response_text,
           [term FOR term IN ['馬券', '賭け', '購入', '金額', '買い目', 'オッズ', '利益', '買うべき', '本命', 'おすすめ']
            IF contains(response_text, term)] AS blocked_terms
    FROM explanation_drafts
)
SELECT draft_id, race_id,
       CASE WHEN response_text IS NULL THEN 'failed'
            WHEN regexp_full_match(response_text, '[\pZ\x09-\x0d\x85]*') THEN 'empty'
            WHEN len(blocked_terms) > 0 THEN 'blocked'
            ELSE 'accepted' END AS verdict,
       blocked_terms
FROM searched
