-- uses: _merged_series _holt_fit
SELECT y.region, y.bu, count(*) AS series, sum(y.s) AS forecast_total,
       (SELECT sum(coalesce(CASE WHEN isnan(v) THEN 0 ELSE v END, 0.0))
        FROM (SELECT region, bu, COLUMNS('^rev_2017_[0-9]{2}$') FROM account_history)
             UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
        WHERE region IS NOT DISTINCT FROM y.region AND bu IS NOT DISTINCT FROM y.bu) AS actual_2017,
       coalesce(max(gl.rev_2018_to_be_allocated), 0.0) AS goal,
       CASE WHEN sum(y.s) = 0 THEN NULL ELSE coalesce(max(gl.rev_2018_to_be_allocated), 0.0) / sum(y.s) END AS scale
FROM year_totals y LEFT JOIN revenue_goals gl ON gl.region = y.region AND gl.bu = y.bu
GROUP BY y.region, y.bu
