"""Structured Streaming jobs that incrementally update stored tables.

Polls can arrive days late and correct earlier ones, and late data must not be dropped. History is therefore kept
in the stored tables rather than as watermarked state in executor memory, and each micro-batch recomputes only the
affected station-days.
"""
