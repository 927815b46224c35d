"""Incremental versions of the call and survey pipelines (Structured Streaming).

Each job reads a source table as a stream, keeps its per-key state in the
streaming state store and writes every micro-batch idempotently, keyed by
batch id, so a restart from the checkpoint loses and repeats nothing.
"""
