-- Number of catalogue products.
SELECT count(*) AS products FROM catalog_specs
