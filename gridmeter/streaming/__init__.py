"""Structured Streaming jobs over landed export files.

Every job reads landed lines with :func:`landed_lines_stream`, validates
them as the batch loads do, and keeps its result in a table under an
output folder, with its progress in a checkpoint folder so that a stopped
job restarts without losing or repeating lines.
"""
