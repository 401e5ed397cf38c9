-- Files, bytes and late files per UTC day of landing.
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
  count(*) FILTER (WHERE modified_at < landed_at - INTERVAL 7 DAY)::BIGINT AS late_files
FROM landing_files GROUP BY 1
