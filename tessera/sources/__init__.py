"""Table readers, the paginated fetcher and table sinks."""
