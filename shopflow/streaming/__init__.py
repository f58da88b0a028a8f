"""Long-running jobs: Structured Streaming queries with checkpoints and exactly-once outputs."""
