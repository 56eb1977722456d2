-- Holt-Winters grid fit (period 12, simple start) for every valid series: the
-- recursion over all 47 weight triples, SSE rounded to 10 significant digits,
-- the smallest (key, alpha, beta, gamma) kept per series.
grid AS (
  SELECT a, b, g FROM (VALUES (0.1), (0.3), (0.5), (0.7), (0.9)) x(a)
  CROSS JOIN (VALUES (0.01), (0.1), (0.3)) y(b) CROSS JOIN (VALUES (0.01), (0.1), (0.3), (0.5)) z(g)
  WHERE b <= a + 1e-12 AND g <= 1 - a + 1e-12
),
hw_init AS (
  SELECT region, bu, master_account_id, product,
         avg(v) FILTER (WHERE t <= 12) AS l0,
         (avg(v) FILTER (WHERE t > 12 AND t <= 24) - avg(v) FILTER (WHERE t <= 12)) / 12 AS b0,
         list(v ORDER BY t) FILTER (WHERE t <= 12) AS first_year
  FROM cells GROUP BY region, bu, master_account_id, product
),
hw AS (
  SELECT i.region, i.bu, i.master_account_id, i.product, gr.a, gr.b AS beta, gr.g, 0 AS t,
         i.l0 AS l, i.b0 AS b, list_transform(i.first_year, lambda x: x - i.l0) AS s, 0.0::DOUBLE AS sse
  FROM hw_init i CROSS JOIN grid gr JOIN series z
    ON z.region IS NOT DISTINCT FROM i.region AND z.bu IS NOT DISTINCT FROM i.bu
   AND z.master_account_id IS NOT DISTINCT FROM i.master_account_id AND z.product IS NOT DISTINCT FROM i.product
  WHERE z.valid
  UNION ALL
  SELECT h.region, h.bu, h.master_account_id, h.product, h.a, h.beta, h.g, h.t + 1,
         h.a * (c.v - h.s[1]) + (1 - h.a) * (h.l + h.b),
         h.beta * ((h.a * (c.v - h.s[1]) + (1 - h.a) * (h.l + h.b)) - h.l) + (1 - h.beta) * h.b,
         list_append(h.s[2:], h.g * (c.v - h.l - h.b) + (1 - h.g) * h.s[1]),
         h.sse + (c.v - (h.l + h.b + h.s[1])) * (c.v - (h.l + h.b + h.s[1]))
  FROM hw h JOIN cells c
    ON c.region IS NOT DISTINCT FROM h.region AND c.bu IS NOT DISTINCT FROM h.bu
   AND c.master_account_id IS NOT DISTINCT FROM h.master_account_id
   AND c.product IS NOT DISTINCT FROM h.product AND c.t = h.t + 1
),
scored AS (
  SELECT *, CASE WHEN sse = 0 THEN 0.0 ELSE CAST(printf('%.9e', sse) AS DOUBLE) END AS key
  FROM hw WHERE t = 24
),
best AS (
  SELECT region, bu, master_account_id, product,
         arg_min(struct_pack(a := a, beta := beta, g := g, sse := sse, l := l, b := b, s := s),
                 struct_pack(k := key, a := a, beta := beta, g := g)) AS w
  FROM scored GROUP BY region, bu, master_account_id, product
),
hw_best AS (
  SELECT z.region, z.bu, z.master_account_id, z.product, z.valid, z.all_zero, x.w
  FROM series z LEFT JOIN best x
    ON x.region IS NOT DISTINCT FROM z.region AND x.bu IS NOT DISTINCT FROM z.bu
   AND x.master_account_id IS NOT DISTINCT FROM z.master_account_id AND x.product IS NOT DISTINCT FROM z.product
),
hw_clamped AS (
  SELECT region, bu, master_account_id, product, k.range AS h,
         greatest(CASE WHEN valid AND NOT all_zero THEN w.l + k.range * w.b + w.s[((k.range - 1) % 12) + 1] ELSE 0.0 END, 0.0) AS f
  FROM hw_best CROSS JOIN range(1, 13) k
),
hw_year AS (
  SELECT region, bu, master_account_id, product, sum(f) AS s FROM hw_clamped GROUP BY region, bu, master_account_id, product
),
hw_groups AS (SELECT region, bu, sum(s) AS total FROM hw_year GROUP BY region, bu),
hw_goal AS (
  SELECT y.region, y.bu, y.master_account_id, y.product, y.s, g.total, coalesce(gl.rev_2018_to_be_allocated, 0.0) AS goal
  FROM hw_year y
  JOIN hw_groups g ON g.region IS NOT DISTINCT FROM y.region AND g.bu IS NOT DISTINCT FROM y.bu
  LEFT JOIN revenue_goals gl ON gl.region = y.region AND gl.bu = y.bu
)
