"""Structured Streaming versions of the ingest and upsert jobs.

Every job reads its raw table as a file stream, cleans each micro-batch with
the same column logic as the batch job, and keeps its progress in a
checkpoint below the shared work folder, so a stopped job resumes where it
left off and no input row is written twice.
"""
