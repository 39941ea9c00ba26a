SELECT DISTINCT source, line_no, line, received_at FROM log_lines
