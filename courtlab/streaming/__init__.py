"""Structured Streaming jobs for the scorers' live feed and incoming season files.

Each job has three entry points: ``start_*`` takes a streaming DataFrame and returns the running
query, ``read_*`` reads the output committed so far, and ``stream_*`` processes all available input
in a data directory and returns the result. Restarting with the same ``output_dir`` resumes from
the checkpoint.
"""
