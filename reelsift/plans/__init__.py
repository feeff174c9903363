"""Batch jobs. Each stage reads the previous stage's stored output and overwrites its own output when rerun."""
