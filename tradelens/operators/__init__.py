"""Reusable DataFrame operators: merges, report blocks, incremental cursors and checked broadcasts."""
