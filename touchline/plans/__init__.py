"""Jobs that modify stored tables: loading, building, merging and maintenance.

A warehouse is a single directory. `raw/` is shared, and each target (`prod`, `ci`, ...) has its own
directory alongside it. Every job can be interrupted at any point and safely rerun.
"""
