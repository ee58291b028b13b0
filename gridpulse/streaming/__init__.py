"""Structured Streaming versions of the loads and gold tables.

The raw feed arrives as files in a landing folder; a stream reads them in
arrival order. Every query keeps its progress in a checkpoint folder and
writes in an idempotent way (Spark's file sink, or per-batch folders keyed
by the batch id), so a restart resumes where it stopped without losing or
repeating rows.
"""
