"""Streaming jobs that keep tables up to date between nightly builds.

The jobs use no watermarks because late-arriving sales must always be counted. Each job stores
its checkpoint alongside its output and can be restarted without losing or duplicating rows.
"""
