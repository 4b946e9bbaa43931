"""Column expressions shared by the jobs: text folding, geography and time."""
