"""Batch jobs that persist tables across runs. Each is safe to interrupt and rerun."""
