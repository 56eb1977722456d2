WITH cells AS (
  SELECT region, bu, v
  FROM (SELECT region, bu, COLUMNS('^rev_2017_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
), h AS (
  SELECT region, bu, sum(CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE v END) AS last_year_revenue
  FROM cells GROUP BY region, bu
), g AS (
  SELECT region, bu, CAST(rev_2018_to_be_allocated AS DOUBLE) AS goal FROM revenue_goals
)
SELECT coalesce(h.region, g.region) AS region, coalesce(h.bu, g.bu) AS bu, g.goal, h.last_year_revenue,
       CASE WHEN h.last_year_revenue > 0 THEN g.goal / h.last_year_revenue - 1 END AS growth
FROM h FULL OUTER JOIN g ON h.region = g.region AND h.bu = g.bu
