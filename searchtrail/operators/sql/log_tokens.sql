SELECT source, line_no, pos::INT AS pos, token FROM block_tokens
