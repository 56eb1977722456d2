WITH pairs AS (SELECT DISTINCT date_trunc('month', posting_date)::DATE AS month,
                      date_trunc('month', loaded_at::TIMESTAMP)::DATE AS load_month FROM revenue_postings),
loads AS (SELECT DISTINCT load_month FROM pairs),
known AS (SELECT load_month, posting_date, revenue FROM (
    SELECT l.load_month, p.* FROM loads l JOIN (SELECT DISTINCT * FROM revenue_postings) p
      ON date_trunc('month', p.loaded_at::TIMESTAMP)::DATE <= l.load_month)
    QUALIFY row_number() OVER (PARTITION BY load_month, posting_id ORDER BY loaded_at DESC) = 1),
sums AS (SELECT load_month, date_trunc('month', posting_date)::DATE AS month, sum(CASE WHEN isnan(revenue) THEN 0 ELSE coalesce(revenue, 0) END) AS known
         FROM known GROUP BY ALL),
final AS (SELECT date_trunc('month', posting_date)::DATE AS month, sum(CASE WHEN isnan(revenue) THEN 0 ELSE coalesce(revenue, 0) END) AS final
          FROM (SELECT * FROM (SELECT DISTINCT * FROM revenue_postings) QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1) GROUP BY ALL)
SELECT p.month, p.load_month, datediff('month', p.month, p.load_month)::INT AS months_after,
       coalesce(known, 0) AS known_revenue, coalesce(final, 0) AS final_revenue,
       CASE WHEN abs(coalesce(final, 0)) > 0.005 THEN coalesce(known, 0) / final END AS completeness
FROM pairs p LEFT JOIN sums s ON s.month = p.month AND s.load_month = p.load_month LEFT JOIN final f ON f.month = p.month
