SELECT source, line_no, marker, search_id, doc_ids FROM fields
