-- uses: _merged_series
SELECT c.region, c.bu, c.master_account_id, c.product, list(c.v ORDER BY c.t) AS y,
       (SELECT count(*) FROM account_history h
        WHERE h.region IS NOT DISTINCT FROM c.region AND h.bu IS NOT DISTINCT FROM c.bu
          AND h.master_account_id IS NOT DISTINCT FROM c.master_account_id
          AND h.product IS NOT DISTINCT FROM c.product) AS source_rows
FROM cells c GROUP BY c.region, c.bu, c.master_account_id, c.product
