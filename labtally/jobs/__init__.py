"""Batch jobs that write to a warehouse. All are safe to rerun after an interruption.

Each job also has a `(spark, data_dir)` entry point that runs it on the tables in a directory and
returns the stored result. It uses a scratch warehouse unless `warehouse` is provided.
"""
