-- The first row of each request's scored search result.
WITH s AS ({scored_component_search})
SELECT request_id, source_table, id, score, tier FROM s WHERE rank = 1
