"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive months late and must not be dropped, so no job uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.

The `start_` functions take streaming DataFrames from any source and return the running query. By
default it stops after processing all available data; pass a trigger interval as `every`, such as
"1 minute", to keep it running.
"""
