"""Streaming jobs that update metrics incrementally as ERP rows arrive.

Each job reads Parquet files from a folder, processes all available data and stops. When rerun with
the same warehouse, it resumes from its checkpoint, even after a crash in the middle of a batch.
"""
