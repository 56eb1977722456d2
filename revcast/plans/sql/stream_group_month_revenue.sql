WITH latest AS (
  SELECT DISTINCT ON (posting_id) * FROM revenue_postings ORDER BY posting_id, loaded_at DESC
)
SELECT region, bu, CAST(date_trunc('month', posting_date) AS DATE) AS month,
       coalesce(sum(revenue), 0.0) AS revenue, count(*) AS postings
FROM latest GROUP BY ALL
