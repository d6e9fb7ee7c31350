"""Streaming jobs: landed files processed incrementally, exactly once across restarts."""
