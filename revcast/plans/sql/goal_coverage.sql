WITH groups AS (
  SELECT region, bu, count(*) AS series
  FROM (SELECT DISTINCT region, bu, master_account_id, product FROM account_history)
  GROUP BY region, bu
)
SELECT coalesce(g.region, s.region) AS region, coalesce(g.bu, s.bu) AS bu,
       coalesce(s.series, 0) AS series, g.region IS NOT NULL AS has_goal, g.rev_2018_to_be_allocated AS goal
FROM groups s FULL OUTER JOIN revenue_goals g
  ON g.region IS NOT DISTINCT FROM s.region AND g.bu IS NOT DISTINCT FROM s.bu
