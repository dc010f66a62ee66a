"""Batch jobs that publish the lake's tables. Each can be rerun after a failure without cleanup."""
