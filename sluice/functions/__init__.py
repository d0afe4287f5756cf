"""Column expressions shared by the cleaning, checking and reporting jobs."""
