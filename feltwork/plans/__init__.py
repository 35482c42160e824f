"""Batch jobs that read input, apply operators and write tables. Each is safe to rerun after an interruption."""
