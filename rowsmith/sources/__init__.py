"""Inputs: tables, lists and JSON Lines."""
