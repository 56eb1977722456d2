WITH attributes AS (
  SELECT master_account_id, 'account_name' AS attribute, account_name AS value FROM account_history
  UNION ALL SELECT master_account_id, 'industry', industry FROM account_history
  UNION ALL SELECT master_account_id, 'account_size', account_size FROM account_history
),
counts AS (
  SELECT master_account_id, attribute, value, count(*) AS n FROM attributes WHERE value IS NOT NULL
  GROUP BY master_account_id, attribute, value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY master_account_id, attribute ORDER BY n DESC, value) AS place FROM counts
),
accounts AS (
  SELECT master_account_id FROM account_history UNION SELECT master_account_id FROM revenue_postings
)
SELECT a.master_account_id, max(r.value) FILTER (r.attribute = 'account_name' AND r.place = 1) AS account_name,
       max(r.value) FILTER (r.attribute = 'industry' AND r.place = 1) AS industry,
       max(r.value) FILTER (r.attribute = 'account_size' AND r.place = 1) AS account_size,
       coalesce(max(r.place) > 1, false) AS conflicting
FROM accounts a LEFT JOIN ranked r ON r.master_account_id = a.master_account_id
WHERE a.master_account_id IS NOT NULL GROUP BY a.master_account_id
