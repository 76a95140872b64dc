"""Streaming jobs that sync changes from the live legacy system. Each can be stopped at any point and resumed."""
