"""Runnable jobs: incremental order ingest and trip table maintenance."""
