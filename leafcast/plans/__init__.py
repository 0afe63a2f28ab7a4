"""End-to-end batch jobs, from input to written output."""
