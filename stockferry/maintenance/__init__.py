"""Maintenance jobs that modify existing target rows, unlike the append-only loads.

They rewrite file-based tables. A rewrite is committed only once complete, so a failed job leaves the table unchanged.
"""
