"""The daily job: its four stages, each step of them as a job of its own, and the run itself.

A job takes a session and a folder of extracts. One that stores its result also takes the root of
the lake to write to, and returns the table as read back from there.
"""
