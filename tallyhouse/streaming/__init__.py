"""Structured Streaming jobs that incrementally update the same tables as new extract files arrive.

The jobs never drop late data, so none uses a watermark. Each produces the same result regardless of
micro-batch boundaries, and resumes from its checkpoint in the lake after a restart.
"""
