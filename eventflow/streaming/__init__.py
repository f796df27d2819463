"""Streaming forms of the jobs: file-fed streams, state, checkpoints and restarts."""
