SELECT source, block_no, event, ts, search_id, query_text, result_count, opened_count, best_rank, seconds_to_open FROM outcomes
