"""DataFrame operators: ranking, dedupe, expansion, checks, schema changes, lookups."""
