-- same as: postings_upsert
