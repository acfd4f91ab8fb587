"""Structured Streaming jobs that keep tables up to date as data arrives.

Price corrections can arrive weeks later, so the jobs accept all late data and use no watermarks.
Instead of holding all history as streaming state, they store it in keyed tables and recompute what
each micro-batch affects. Every step is idempotent, so replaying a batch after a restart causes no
data loss or duplicates.
"""
