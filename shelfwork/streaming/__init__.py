"""Structured Streaming jobs that incrementally update the store's tables as files arrive.

Each job monitors an inbox directory and returns the running query. With a trigger `interval` such
as "1 minute", it runs until stopped; otherwise it processes the available files and terminates.
Restarting with the same `out_dir` resumes from the checkpoint. No job uses a watermark, because
late data must be included regardless of its delay.
"""
