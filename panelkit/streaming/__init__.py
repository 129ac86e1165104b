"""Streaming jobs that incrementally update a table as new source files arrive."""
