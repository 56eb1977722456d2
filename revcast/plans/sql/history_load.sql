SELECT region, bu, master_account_id, product, COLUMNS('^rev_[0-9]{4}_[0-9]{1,2}$')
FROM account_history
