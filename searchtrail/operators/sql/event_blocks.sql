SELECT source, line_no, block_no, event FROM placed
