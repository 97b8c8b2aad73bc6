"""Structured Streaming jobs that keep the study's tables current between batch runs.

Each `start_*` function takes a stream and a workspace and returns the running
query. By default the query stops after processing all available data, which suits
scheduled runs; given a trigger interval, such as "5 minutes", it keeps running.
Restarted on the same workspace, it resumes from its checkpoint without losing or duplicating rows.
"""
