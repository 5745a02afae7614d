"""Structured Streaming jobs over arriving sales lines.

Every job reads the sales feed with its declared schema, keeps its progress
in a checkpoint under the shared checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent: a micro-batch retried after a
failure rewrites the same result, so a restart neither loses nor
double-counts lines.
"""
