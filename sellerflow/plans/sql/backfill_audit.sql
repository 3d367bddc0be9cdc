-- backfill_audit: DuckDB statement of the job's result over views named after the tables.
WITH bs0 AS (SELECT *, trim(purchase_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS _pd FROM buy_sheet),
bs AS (
  SELECT *,
    (CASE WHEN regexp_full_match(_pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(_pd, '%Y-%m-%d') WHEN regexp_full_match(_pd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(_pd, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(_pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(_pd, '%m/%d/%Y') WHEN regexp_full_match(_pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(regexp_replace(_pd, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y') END) AS purchase_ts,
    CAST((CASE WHEN regexp_full_match(_pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(_pd, '%Y-%m-%d') WHEN regexp_full_match(_pd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(_pd, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(_pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(_pd, '%m/%d/%Y') WHEN regexp_full_match(_pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(regexp_replace(_pd, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y') END) AS DATE) AS purchase_day,
    nullif(trim(CASE WHEN asin IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE asin END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS asin_key,
    (CASE WHEN regexp_full_match(trim(replace(replace(cogs, '$', ''), ',', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(replace(replace(cogs, '$', ''), ',', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(cogs, '$', ''), ',', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DOUBLE) END) AS cost,
    trim(replace(CASE WHEN sale_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sale_price END, '$', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS sale_clean,
    coalesce(trim(replace(CASE WHEN sale_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sale_price END, '$', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = 'Replen', false) AS is_replen,
    CASE WHEN regexp_full_match(trim(amount_purchased, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(amount_purchased, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS BIGINT) END AS units
  FROM bs0), rp AS (SELECT *, nullif(trim(CASE WHEN asin IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE asin END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS asin_key, (CASE WHEN regexp_full_match(trim(cost, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(trim(cost, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DOUBLE)) THEN TRY_CAST(trim(cost, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DOUBLE) END) AS cost_value FROM repricer_rows),
fp AS (SELECT tenant, asin_key, row_ord AS src_ord, cost AS src_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant, asin_key ORDER BY row_ord) AS rn FROM bs WHERE asin_key IS NOT NULL) WHERE rn = 1),
bf AS (
  SELECT rp.*, CASE WHEN rp.cost_value IS NULL THEN fp.src_ord END AS source_row_ord,
    CASE WHEN rp.cost_value IS NULL THEN fp.src_cost END AS source_cost,
    coalesce(rp.cost_value, CASE WHEN rp.cost_value IS NULL THEN fp.src_cost END) AS new_cost,
    rp.cost_value IS NULL AND fp.src_cost IS NOT NULL AS filled,
    row_number() OVER (PARTITION BY rp.tenant ORDER BY rp.row_ord) - 1 AS idx
  FROM rp LEFT JOIN fp ON rp.tenant = fp.tenant AND rp.asin_key = fp.asin_key)
SELECT tenant, idx, row_ord, asin_key AS asin, cost AS old_cost, new_cost FROM bf WHERE filled
