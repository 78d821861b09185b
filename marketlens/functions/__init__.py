"""Column expressions shared by the jobs: whole days, month start, exact rounded ratios, key text."""
