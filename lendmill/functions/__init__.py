"""Column expressions shared by all jobs: UTC dates, token units and exact big-integer arithmetic."""
