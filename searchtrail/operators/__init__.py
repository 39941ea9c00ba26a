"""DataFrame operators that turn raw log lines into events, mentions, searches and counts."""
