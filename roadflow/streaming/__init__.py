"""Structured Streaming jobs: continuous collection, ingest and running reports.

Every job keeps its progress in a checkpoint folder, so a restart resumes where
it stopped. Writes are idempotent per micro-batch: keyed appends skip rows
already stored, and running aggregates are written under the batch's epoch id,
so a replayed batch rewrites the same rows instead of adding new ones.
"""
