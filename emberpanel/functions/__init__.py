"""Column expressions shared by the jobs (keys, geometry, guarded windows)."""
