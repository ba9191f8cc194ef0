"""Streaming jobs that incrementally update their outputs as files are added to a source table.

Each job takes a session, a data directory and an output directory. By default it processes all available data, stops
and returns its result. Rerunning with the same output directory resumes from the previous run.

These jobs accept arbitrarily late data, so their state cannot be expired with a watermark. State is kept in tables
rather than Spark's state store, which lets it grow beyond memory and be read by other jobs.
"""
