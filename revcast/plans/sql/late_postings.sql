SELECT DISTINCT posting_id, posting_date, loaded_at,
       CAST(floor(epoch_us(loaded_at - CAST(CAST(date_trunc('month', posting_date) + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ)) / 86400000000.0) AS INTEGER) AS days_late
FROM revenue_postings
WHERE floor(epoch_us(loaded_at - CAST(CAST(date_trunc('month', posting_date) + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ)) / 86400000000.0) >= 30
