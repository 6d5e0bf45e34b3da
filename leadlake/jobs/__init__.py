"""Batch jobs that read stored tables, run a plan and write the result. All are safe to rerun."""
