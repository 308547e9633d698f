"""Structured Streaming jobs that keep reports current as rows arrive.

Each job reads appended files from a source folder, keeps its state in the
query's checkpoint folder and writes to a table.  A restart from the same
checkpoint neither loses nor repeats input: aggregate reports are rewritten
whole from the checkpointed state (an idempotent overwrite), and row outputs
use the file sink, whose commit log makes appends exactly-once.
"""
