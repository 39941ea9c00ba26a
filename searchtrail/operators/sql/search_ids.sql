SELECT source, line_no, search_id FROM fields
