"""Outputs: text folders, line files, callbacks and committed tables."""
