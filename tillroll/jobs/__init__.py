"""Batch jobs. Each reads input paths, writes its results and can be rerun if interrupted."""
