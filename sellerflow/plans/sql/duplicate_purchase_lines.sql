-- duplicate_purchase_lines: DuckDB statement of the job's result over views named after the tables.
WITH g AS (
  SELECT tenant, row_ord,
    min(row_ord) OVER w AS first_row_ord, count(*) OVER w AS copies
  FROM buy_sheet WINDOW w AS (PARTITION BY tenant, purchase_date, product_name, asin, cogs, sale_price, size_color, bundled, amount_purchased, order_no, prep_notes))
SELECT tenant, row_ord, first_row_ord, copies FROM g WHERE row_ord > first_row_ord
