"""Structured Streaming jobs that update tables incrementally as files arrive.

``flows`` defines the streaming queries, ``running`` starts them, and ``jobs`` combines the two into
entry points that take a session and a data directory, like the batch jobs.
"""
