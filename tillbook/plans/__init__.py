"""Multi-step warehouse jobs: loading, building, resuming, quality gates, publishing and full refresh."""
