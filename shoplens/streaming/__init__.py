"""Structured Streaming versions of the cleaning, de-duplication and counting jobs.

Every job reads a folder of arriving Parquet files with a declared schema, processes what is
there (``availableNow`` trigger) and records its progress in a checkpoint folder, so running it
again later resumes where it stopped: no file is read twice and none is skipped.
"""
