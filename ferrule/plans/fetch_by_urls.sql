-- Catalogue rows of the URLs whose ingest failed.
SELECT DISTINCT id, source_url FROM catalog_specs
WHERE source_url IN (SELECT url FROM crawl_ledger WHERE status = 'failed' AND url IS NOT NULL AND trim(url) <> '')
