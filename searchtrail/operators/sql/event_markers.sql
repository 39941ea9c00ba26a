SELECT source, line_no, marker FROM fields
