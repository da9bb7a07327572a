"""Multi-step jobs: table access, the full reload and the whole analysis."""
