-- Backtest: series keyed without the business unit, trained on t = 1..21,
-- scored on t = 22..24. Holt with the least-squares start (basis runs as in
-- the forecast), Holt-Winters with period 7 chosen from the 47-point grid.
cells AS (
  SELECT region, master_account_id, product,
         (CAST(substr(label, 5, 4) AS INTEGER) - 2016) * 12 + CAST(substr(label, 10, 2) AS INTEGER) AS t,
         CASE WHEN count(*) = count(v) THEN sum(v) END AS v
  FROM (SELECT region, master_account_id, product, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
  GROUP BY region, master_account_id, product, label
),
series AS (
  SELECT region, master_account_id, product, bool_and(v IS NOT NULL AND NOT isnan(v)) AS valid
  FROM cells GROUP BY region, master_account_id, product
),
basis AS (
  SELECT 0 AS t, 1.0::DOUBLE AS lu, 0.0::DOUBLE AS tu, 0.0::DOUBLE AS lv, 1.0::DOUBLE AS tv,
         NULL::DOUBLE AS pu, NULL::DOUBLE AS pv
  UNION ALL
  SELECT t + 1, 0.7 * (lu + tu), 0.1 * (0.7 * (lu + tu) - lu) + 0.9 * tu,
         0.7 * (lv + tv), 0.1 * (0.7 * (lv + tv) - lv) + 0.9 * tv, lu + tu, lv + tv
  FROM basis WHERE t < 21
),
runa AS (
  SELECT region, master_account_id, product, 0 AS t, 0.0::DOUBLE AS l, 0.0::DOUBLE AS b, NULL::DOUBLE AS r
  FROM series WHERE valid
  UNION ALL
  SELECT a.region, a.master_account_id, a.product, a.t + 1,
         0.3 * c.v + 0.7 * (a.l + a.b), 0.1 * ((0.3 * c.v + 0.7 * (a.l + a.b)) - a.l) + 0.9 * a.b,
         c.v - (a.l + a.b)
  FROM runa a JOIN cells c
    ON c.region IS NOT DISTINCT FROM a.region AND c.master_account_id IS NOT DISTINCT FROM a.master_account_id
   AND c.product IS NOT DISTINCT FROM a.product AND c.t = a.t + 1
  WHERE a.t < 21
),
holt_start AS (
  SELECT region, master_account_id, product,
         (sum(pu * r) * sum(pv * pv) - sum(pv * r) * sum(pu * pv)) / (sum(pu * pu) * sum(pv * pv) - sum(pu * pv) * sum(pu * pv)) AS level0,
         (sum(pv * r) * sum(pu * pu) - sum(pu * r) * sum(pu * pv)) / (sum(pu * pu) * sum(pv * pv) - sum(pu * pv) * sum(pu * pv)) AS trend0
  FROM runa JOIN basis USING (t) WHERE t >= 1 GROUP BY region, master_account_id, product
),
holt AS (
  SELECT h.region, h.master_account_id, h.product,
         a.l + h.level0 * bs.lu + h.trend0 * bs.lv AS level, a.b + h.level0 * bs.tu + h.trend0 * bs.tv AS trend
  FROM holt_start h
  JOIN runa a ON a.t = 21 AND a.region IS NOT DISTINCT FROM h.region
   AND a.master_account_id IS NOT DISTINCT FROM h.master_account_id AND a.product IS NOT DISTINCT FROM h.product
  JOIN basis bs ON bs.t = 21
),
grid AS (
  SELECT a, b, g FROM (VALUES (0.1), (0.3), (0.5), (0.7), (0.9)) x(a)
  CROSS JOIN (VALUES (0.01), (0.1), (0.3)) y(b) CROSS JOIN (VALUES (0.01), (0.1), (0.3), (0.5)) z(g)
  WHERE b <= a + 1e-12 AND g <= 1 - a + 1e-12
),
hw_init AS (
  SELECT region, master_account_id, product,
         avg(v) FILTER (WHERE t <= 7) AS l0,
         (avg(v) FILTER (WHERE t > 7 AND t <= 14) - avg(v) FILTER (WHERE t <= 7)) / 7 AS b0,
         list(v ORDER BY t) FILTER (WHERE t <= 7) AS first_period
  FROM cells GROUP BY region, master_account_id, product
),
hw AS (
  SELECT i.region, i.master_account_id, i.product, gr.a, gr.b AS beta, gr.g, 0 AS t,
         i.l0 AS l, i.b0 AS b, list_transform(i.first_period, lambda x: x - i.l0) AS s, 0.0::DOUBLE AS sse
  FROM hw_init i CROSS JOIN grid gr JOIN series z
    ON z.region IS NOT DISTINCT FROM i.region AND z.master_account_id IS NOT DISTINCT FROM i.master_account_id
   AND z.product IS NOT DISTINCT FROM i.product
  WHERE z.valid
  UNION ALL
  SELECT h.region, h.master_account_id, h.product, h.a, h.beta, h.g, h.t + 1,
         h.a * (c.v - h.s[1]) + (1 - h.a) * (h.l + h.b),
         h.beta * ((h.a * (c.v - h.s[1]) + (1 - h.a) * (h.l + h.b)) - h.l) + (1 - h.beta) * h.b,
         list_append(h.s[2:], h.g * (c.v - h.l - h.b) + (1 - h.g) * h.s[1]),
         h.sse + (c.v - (h.l + h.b + h.s[1])) * (c.v - (h.l + h.b + h.s[1]))
  FROM hw h JOIN cells c
    ON c.region IS NOT DISTINCT FROM h.region AND c.master_account_id IS NOT DISTINCT FROM h.master_account_id
   AND c.product IS NOT DISTINCT FROM h.product AND c.t = h.t + 1
  WHERE h.t < 21
),
hw_best AS (
  SELECT region, master_account_id, product,
         arg_min(struct_pack(l := l, b := b, s := s),
                 struct_pack(k := CASE WHEN sse = 0 THEN 0.0 ELSE CAST(printf('%.9e', sse) AS DOUBLE) END,
                             a := a, beta := beta, g := g)) AS w
  FROM hw WHERE t = 21 GROUP BY region, master_account_id, product
),
errors AS (
  SELECT c.region, c.master_account_id, c.product,
         (c.v - (ho.level + (c.t - 21) * ho.trend)) ** 2 AS e_holt,
         (c.v - (hb.w.l + (c.t - 21) * hb.w.b + hb.w.s[((c.t - 22) % 7) + 1])) ** 2 AS e_hw
  FROM cells c
  JOIN holt ho ON ho.region IS NOT DISTINCT FROM c.region AND ho.master_account_id IS NOT DISTINCT FROM c.master_account_id
   AND ho.product IS NOT DISTINCT FROM c.product
  JOIN hw_best hb ON hb.region IS NOT DISTINCT FROM c.region AND hb.master_account_id IS NOT DISTINCT FROM c.master_account_id
   AND hb.product IS NOT DISTINCT FROM c.product
  WHERE c.t > 21
),
rmse AS (
  SELECT region, master_account_id, product, sqrt(sum(e_holt) / 3) AS holt, sqrt(sum(e_hw) / 3) AS hw
  FROM errors GROUP BY region, master_account_id, product
),
rmse_long AS (
  SELECT z.region, z.master_account_id, z.product, m.method,
         CASE WHEN z.valid THEN CASE m.method WHEN 'Holt-Linear' THEN r.holt ELSE r.hw END END AS rmse
  FROM series z CROSS JOIN (VALUES ('Holt-Linear'), ('Holt-Winters')) m(method)
  LEFT JOIN rmse r ON r.region IS NOT DISTINCT FROM z.region AND r.master_account_id IS NOT DISTINCT FROM z.master_account_id
   AND r.product IS NOT DISTINCT FROM z.product
),
preds AS (
  SELECT z.region, z.master_account_id, z.product, z.valid, c.t,
         CASE WHEN z.valid THEN ho.level + (c.t - 21) * ho.trend END AS holt,
         CASE WHEN z.valid THEN hb.w.l + (c.t - 21) * hb.w.b + hb.w.s[((c.t - 22) % 7) + 1] END AS hw
  FROM series z
  JOIN cells c ON c.region IS NOT DISTINCT FROM z.region AND c.master_account_id IS NOT DISTINCT FROM z.master_account_id
   AND c.product IS NOT DISTINCT FROM z.product AND c.t > 21
  LEFT JOIN holt ho ON ho.region IS NOT DISTINCT FROM z.region AND ho.master_account_id IS NOT DISTINCT FROM z.master_account_id
   AND ho.product IS NOT DISTINCT FROM z.product
  LEFT JOIN hw_best hb ON hb.region IS NOT DISTINCT FROM z.region AND hb.master_account_id IS NOT DISTINCT FROM z.master_account_id
   AND hb.product IS NOT DISTINCT FROM z.product
)
