-- cost_backfill_strict_check: DuckDB statement of the job's result over views named after the tables.
WITH bad AS (
  SELECT tenant, min(row_ord) AS first_bad_row_ord, count(*) AS bad_costs FROM buy_sheet WHERE NOT (cogs IS NULL OR cogs IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND NOT coalesce(regexp_full_match(trim(replace(replace(cogs, '$', ''), ',', ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) GROUP BY tenant),
t AS (SELECT DISTINCT tenant FROM repricer_rows)
SELECT t.tenant, bad.first_bad_row_ord IS NULL AS ok, bad.first_bad_row_ord, coalesce(bad.bad_costs, 0) AS bad_costs
FROM t LEFT JOIN bad USING (tenant)
