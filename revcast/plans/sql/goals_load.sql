SELECT region, bu, CAST(rev_2018_to_be_allocated AS DOUBLE) AS rev_2018_to_be_allocated FROM revenue_goals
