"""Column expressions shared by the jobs: time, geometry, text and ids."""
