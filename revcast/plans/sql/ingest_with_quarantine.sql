WITH found AS (
  SELECT h.*, (SELECT count(*) FROM dim_product p WHERE lower(p.product_name) = lower(h.product)) AS products,
         (SELECT count(*) FROM dim_bu_region br JOIN dim_bu b ON b.bu_id = br.bu_id JOIN dim_region r ON r.region_id = br.region_id
          WHERE lower(b.bu_name) = lower(h.bu) AND lower(r.region_name) = lower(h.region)) AS pairs
  FROM account_history h
),
cells AS (
  SELECT CASE WHEN products > 0 AND pairs > 0 THEN 'loaded' WHEN pairs > 0 THEN 'product'
              WHEN products > 0 THEN 'bu_region' ELSE 'both' END AS outcome,
         make_date(CAST(substr(label, 5, 4) AS INTEGER), CAST(substr(label, 10, 2) AS INTEGER), 1) AS month,
         products * pairs AS facts, CASE WHEN isnan(revenue) THEN 0.0 ELSE coalesce(revenue, 0.0) END AS revenue
  FROM (SELECT products, pairs, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM found)
       UNPIVOT INCLUDE NULLS (revenue FOR label IN (COLUMNS('^rev_')))
)
SELECT o.outcome, m.month, count(c.outcome) AS source_rows, CAST(coalesce(sum(c.facts), 0) AS BIGINT) AS fact_rows,
       coalesce(sum(c.revenue), 0.0) AS revenue
FROM (VALUES ('loaded'), ('product'), ('bu_region'), ('both')) o(outcome)
CROSS JOIN (SELECT DISTINCT month FROM cells) m
LEFT JOIN cells c ON c.outcome = o.outcome AND c.month = m.month
GROUP BY o.outcome, m.month
