"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark: late-arriving rows always count towards the month they were prescribed in.
"""
