SELECT source, line_no, doc_ids FROM fields
