SELECT region, bu, master_account_id, product, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account_history h
         WHERE h.region IS NOT DISTINCT FROM a.region AND h.bu IS NOT DISTINCT FROM a.bu
           AND h.master_account_id IS NOT DISTINCT FROM a.master_account_id
           AND h.product IS NOT DISTINCT FROM a.product)) AS distinct_rows
FROM account_history a GROUP BY region, bu, master_account_id, product HAVING count(*) >= 2
