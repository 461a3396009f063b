-- Relaxed batch search: the rows of the stage the ladder chooses.
WITH sm AS ({search_matches}),
ch AS ({relaxation_stage_counts})
SELECT sm.request_id, sm.id, CAST(sm.rank AS INTEGER) AS rank, ch.chosen_stage AS stage
FROM sm JOIN ch ON sm.request_id = ch.request_id AND sm.stage = ch.chosen_stage
WHERE sm.rank <= sm.k
