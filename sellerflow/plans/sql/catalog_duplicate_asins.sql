-- catalog_duplicate_asins: DuckDB statement of the job's result over views named after the tables.
WITH cs AS (SELECT *, nullif(trim(CASE WHEN asin IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE asin END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS asin_key FROM catalog_rows),
g AS (SELECT tenant, asin_key, count(*) AS rows, count(DISTINCT sku) AS skus, arg_min(sku, row_ord) AS first_sku0,
  count(DISTINCT cost) AS distinct_costs, bool_or(cost IS NULL) AS has_null_cost FROM cs WHERE asin_key IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2),
f AS (SELECT tenant, asin_key, sku AS first_sku FROM (SELECT *, row_number() OVER (PARTITION BY tenant, asin_key ORDER BY row_ord) rn FROM cs) WHERE rn = 1)
SELECT g.tenant, g.asin_key, g.rows, g.skus, f.first_sku, g.distinct_costs, g.has_null_cost FROM g JOIN f ON g.tenant = f.tenant AND g.asin_key = f.asin_key
