"""Structured Streaming jobs that incrementally update published tables as files arrive.

Each ``follow_*`` function starts a stream from inbox folders to an output folder. Each has a companion
function taking ``(spark, data_dir)`` that replays the input tables through that stream in several
micro-batches and returns the final result.

No stream uses an event-time watermark: orders and crime reports can arrive months late and must still be counted.
"""
