"""Table readers, landed-feed parsers and partitioned writers."""
