"""Structured Streaming jobs that incrementally update warehouse tables.

Each `start_*` function takes any streaming DataFrame of experiments, or a directory to watch, and
returns the running query. When restarted on the same warehouse, it resumes from its checkpoint.
No watermarks are used, because records can arrive months late and must still be counted.

Each job also has a `(spark, data_dir)` entry point, which replays the tables in a directory
through the job in several micro-batches and returns the stored output.
"""
