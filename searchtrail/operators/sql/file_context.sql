FROM file_mentions
