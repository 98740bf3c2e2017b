"""Multi-step jobs: snapshot building, incremental enrichment, dashboard refresh."""
