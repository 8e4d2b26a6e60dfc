"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes streaming DataFrames and an output path for its ``checkpoint`` and
``table`` directories; the matching ``read_*`` function reads the table. A job restarted with the
same output path resumes without data loss or duplicates.

Late events are never dropped. Results do not depend on arrival order or micro-batch boundaries.
The jobs keep no state on the executors: state is stored in Parquet files under ``seen``, and each
batch reads only the date partitions it needs.
"""
