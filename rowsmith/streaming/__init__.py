"""Landed lines as a stream."""
