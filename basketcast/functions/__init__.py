"""Column expressions shared by the jobs (money, hashing, dates, ages, orderings)."""
