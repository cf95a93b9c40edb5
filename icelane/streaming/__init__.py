"""Streaming jobs that incrementally update stored tables as feed files arrive.

Feed rows can arrive weeks late and must not be dropped, so no job uses a watermark. Each
micro-batch appends only its own changes, tagged with its batch id so that replays are idempotent.
"""
