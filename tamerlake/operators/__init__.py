"""DataFrame-to-DataFrame jobs: features, reports, lookups, checks and maintenance."""
