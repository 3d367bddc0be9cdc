-- validate_listing_template: DuckDB statement of the job's result over views named after the tables.
WITH slots(slot, want) AS (VALUES ('Your Search Term', NULL), ('Recommended Action', NULL), ('Amazon''s Title', NULL),
  ('Record Action', NULL), ('Seller SKU', NULL), ('Merchant Suggested ASIN', NULL), ('Offering Condition Type', NULL),
  ('Fulfillment Channel Code (US)', NULL), ('Your Price USD (Sell on Amazon, US)', NULL), ('position 55', 55), ('position 58', 58)),
pos AS (SELECT slot, CAST(CASE WHEN want IS NULL THEN (SELECT min(position) FROM listing_headers WHERE header = slot)
  ELSE (SELECT min(position) FROM listing_headers WHERE position = want) END AS INTEGER) AS position FROM slots)
SELECT slot, position, (SELECT count(*) FROM pos WHERE position IS NULL) = 0 AS ok FROM pos
