-- uses: _merged_series _holt_fit
SELECT region, bu, master_account_id, product, level0, trend0, level, trend,
       CASE WHEN valid THEN (
         SELECT sum((a.r - holt.level0 * bs.pu - holt.trend0 * bs.pv) ** 2)
         FROM runa a JOIN basis bs ON bs.t = a.t
         WHERE a.t >= 1 AND a.region IS NOT DISTINCT FROM holt.region AND a.bu IS NOT DISTINCT FROM holt.bu
           AND a.master_account_id IS NOT DISTINCT FROM holt.master_account_id
           AND a.product IS NOT DISTINCT FROM holt.product) END AS sse
FROM holt
