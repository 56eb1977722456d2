-- same as: postings_latest
