-- Faceted batch search: stage 0 of the search matches, top k per request.
WITH sm AS ({search_matches})
SELECT request_id, id, CAST(rank AS INTEGER) AS rank FROM sm WHERE stage = 0 AND rank <= k
