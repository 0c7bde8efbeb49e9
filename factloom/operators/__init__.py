"""DataFrame operators: normalisation, deduplication and merge, reports, audits."""
