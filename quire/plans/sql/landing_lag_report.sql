-- Lag from modification to landing per day of arrival, in hours that occur.
WITH lags AS (
  SELECT (epoch_us(landed_at) // 86400000000)::INTEGER AS d, (epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000 AS h FROM landing_files
)
SELECT DATE '1970-01-01' + d AS day, count(*)::BIGINT AS files, min(h) AS min_hours, quantile_disc(h, 0.5) AS median_hours,
  quantile_disc(h, 0.9) AS p90_hours, quantile_disc(h, 0.99) AS p99_hours, max(h) AS max_hours
FROM lags GROUP BY d
