"""Structured Streaming jobs that keep stored results up to date as data arrives.

No job uses a watermark, so late-arriving corrections are always applied.
"""
