"""I/O for CSV samples, path-based tables, resumable batches and scratch space."""
