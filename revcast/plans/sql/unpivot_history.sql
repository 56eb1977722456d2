SELECT region, master_account_id, account_name, industry, account_size, product, bu,
       make_date(CAST(substr(label, 5, 4) AS INTEGER), CAST(substr(label, 10, 2) AS INTEGER), 1) AS month,
       revenue
FROM account_history UNPIVOT INCLUDE NULLS (revenue FOR label IN (COLUMNS('^rev_[0-9]{4}_[0-9]{2}$')))
