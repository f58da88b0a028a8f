"""Column expressions shared by operators: JSON access, time buckets and list parsing."""
