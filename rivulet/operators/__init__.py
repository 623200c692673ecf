"""DataFrame operators: ordered scans, windows, changelogs, routing, enrichment and merges."""
