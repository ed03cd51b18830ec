"""Batch jobs that read and write stored tables. Each can be safely rerun after an interruption."""
