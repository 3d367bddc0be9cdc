-- resolve_watermarks: DuckDB statement of the job's result over views named after the tables.
SELECT r.tenant, p.pipeline,
  coalesce((SELECT CAST(try_strptime(w.last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks w WHERE w.mark_id = p.pipeline || '/*'
            AND regexp_full_match(w.last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01') AS shared_mark,
  (SELECT CAST(try_strptime(w.last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks w WHERE w.mark_id = p.pipeline || '/' || r.tenant
            AND regexp_full_match(w.last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS own_mark,
  coalesce((SELECT CAST(try_strptime(w.last_processed_date, '%Y-%m-%d') AS DATE) FROM watermarks w WHERE w.mark_id = p.pipeline || '/*'
            AND regexp_full_match(w.last_processed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), DATE '2000-01-01') AS mark
FROM seller_registry r, (VALUES ('prep'), ('sync')) p(pipeline)
