-- apply_cost_fills: DuckDB statement of the job's result over views named after the tables.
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
  FROM bs0),
cs AS (SELECT *, nullif(trim(CASE WHEN asin IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE asin END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS asin_key FROM catalog_rows),
cf AS (
  SELECT tenant, asin_key, sku, cost AS catalog_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, asin_key ORDER BY row_ord) AS rn FROM cs WHERE asin_key IS NOT NULL)
  WHERE rn = 1),
st AS (SELECT tenant, nullif(trim(email, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS report_to FROM seller_registry WHERE nullif(trim(sheet_ref, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL),
cand AS (SELECT bs.* FROM bs JOIN st USING (tenant) WHERE purchase_day >= coalesce((SELECT CAST(try_strptime(last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks WHERE mark_id = 'sync/*' AND regexp_full_match(last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01')),
p AS (SELECT * FROM cand WHERE NOT is_replen AND asin_key IS NOT NULL),
pw AS (
  SELECT p.*, cf.sku AS cat_sku, cf.catalog_cost, cf.asin_key IS NOT NULL AS in_catalog,
    row_number() OVER w AS rn,
    first_value(p.cost IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_cost,
    first_value(p.cost IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_cost
  FROM p LEFT JOIN cf ON p.tenant = cf.tenant AND p.asin_key = cf.asin_key
  WINDOW w AS (PARTITION BY p.tenant, p.asin_key ORDER BY p.row_ord)),
ev AS (
  SELECT *,
    coalesce(catalog_cost, earlier_cost) AS prior_cost,
    CASE WHEN NOT in_catalog AND rn = 1 THEN 'NEW'
         WHEN coalesce(catalog_cost, earlier_cost) IS NULL THEN 'FILL'
         WHEN cost IS NULL OR cost <> coalesce(catalog_cost, earlier_cost) THEN 'DRIFT'
         ELSE 'SAME' END AS action,
    CASE WHEN in_catalog THEN cat_sku ELSE (chr(65 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 1, 15) AS UBIGINT) // 17576) % 26 AS INTEGER)) || chr(65 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 1, 15) AS UBIGINT) // 676) % 26 AS INTEGER)) || chr(65 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 1, 15) AS UBIGINT) // 26) % 26 AS INTEGER)) || chr(65 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 1, 15) AS UBIGINT) // 1) % 26 AS INTEGER)) || '-' || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 60466176) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 60466176) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 60466176) % 36 AS INTEGER)) END) || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1679616) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1679616) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1679616) % 36 AS INTEGER)) END) || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 46656) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 46656) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 46656) % 36 AS INTEGER)) END) || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1296) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1296) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1296) % 36 AS INTEGER)) END) || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 36) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 36) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 36) % 36 AS INTEGER)) END) || (CASE WHEN CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1) % 36 AS INTEGER) < 10 THEN chr(48 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1) % 36 AS INTEGER)) ELSE chr(55 + CAST((CAST('0x' || substr(sha256(concat_ws(chr(31), '', tenant, asin_key)), 16, 15) AS UBIGINT) // 1) % 36 AS INTEGER)) END)) END AS sku
  FROM pw),
fills AS (
  SELECT tenant, asin_key, cost AS fill_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, asin_key ORDER BY row_ord) AS frn
    FROM ev WHERE action = 'FILL' AND cost IS NOT NULL)
  WHERE frn = 1)
SELECT cs.tenant, cs.row_ord, cs.asin, cs.sku, coalesce(fills.fill_cost, cs.cost) AS cost, fills.fill_cost IS NOT NULL AS filled
FROM cs LEFT JOIN fills ON cs.tenant = fills.tenant AND cs.asin_key = fills.asin_key
