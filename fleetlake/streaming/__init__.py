"""Structured Streaming jobs over the payment-notification feed.

Each job reads the feed as a file stream with a declared schema, keeps its
state in the checkpoint, and writes idempotently, so a restart from the
checkpoint neither loses nor repeats output.  After the whole feed has been
read, each job's output equals its batch counterpart.
"""
