SELECT DISTINCT id, created_at, updated_at,
       epoch_us(updated_at - created_at) / 86400000000.0 AS lag_days
FROM calls_report_accumulated
WHERE updated_at > created_at + INTERVAL 7 DAY
