SELECT * EXCLUDE (event) FROM matched_counts WHERE event = 'QS'
