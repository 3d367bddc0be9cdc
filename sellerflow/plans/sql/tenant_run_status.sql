-- tenant_run_status: DuckDB statement of the job's result over views named after the tables.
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
reg AS (SELECT tenant, nullif(trim(sheet_ref, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AS has_sheet, nullif(trim(email, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AS has_email FROM seller_registry),
c AS (SELECT tenant,
  count(*) FILTER (WHERE purchase_day >= coalesce((SELECT CAST(try_strptime(last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks WHERE mark_id = 'prep/*' AND regexp_full_match(last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01')) AS prep_rows,
  count(*) FILTER (WHERE purchase_day >= coalesce((SELECT CAST(try_strptime(last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks WHERE mark_id = 'sync/*' AND regexp_full_match(last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01') AND NOT is_replen AND asin_key IS NOT NULL) AS sync_rows,
  count(*) FILTER (WHERE purchase_ts IS NULL) AS bad_dates,
  count(*) FILTER (WHERE purchase_day >= coalesce((SELECT CAST(try_strptime(last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks WHERE mark_id = 'sync/*' AND regexp_full_match(last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01') AND NOT is_replen AND asin_key IS NULL) AS sync_blank
  FROM bs GROUP BY tenant),
x AS (
  SELECT reg.tenant, 'prep' AS pipeline, has_sheet AND has_email AS ok, coalesce(c.prep_rows, 0) AS rows_out, coalesce(c.bad_dates, 0) AS bad_dates, 0 AS blank_keys
  FROM reg LEFT JOIN c USING (tenant)
  UNION ALL
  SELECT reg.tenant, 'sync', has_sheet, coalesce(c.sync_rows, 0), coalesce(c.bad_dates, 0), coalesce(c.sync_blank, 0)
  FROM reg LEFT JOIN c USING (tenant))
SELECT tenant, pipeline, CASE WHEN NOT ok THEN 'skipped' WHEN rows_out = 0 THEN 'idle' ELSE 'processed' END AS status,
  CASE WHEN ok THEN rows_out ELSE 0 END AS rows_out, CASE WHEN ok THEN bad_dates ELSE 0 END AS bad_dates,
  CASE WHEN ok THEN blank_keys ELSE 0 END AS blank_keys FROM x
