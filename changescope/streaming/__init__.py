"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark, because corrections must be processed however late they arrive. Every micro-batch is
idempotent, so restarting a stream from its checkpoint neither loses nor duplicates data.
"""
