SELECT DISTINCT ON (posting_id) posting_id, master_account_id, region, bu, product, posting_date, revenue, loaded_at
FROM revenue_postings ORDER BY posting_id, loaded_at DESC
