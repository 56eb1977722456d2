-- same as: monthly_series_from_postings
