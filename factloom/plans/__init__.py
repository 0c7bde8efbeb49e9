"""Multi-step jobs: ingest runs and the published fact store."""
