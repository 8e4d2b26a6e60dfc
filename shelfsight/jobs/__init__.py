"""Batch jobs that take input and output paths and are safe to rerun."""
