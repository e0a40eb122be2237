"""Operators that work on any table: keyed writes, audit, constraints and normalization."""
