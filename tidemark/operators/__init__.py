"""DataFrame-to-DataFrame operators: keyed merges, histories and summaries."""
