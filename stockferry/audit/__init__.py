"""Read-only pre- and post-migration checks on the source, the stock sheets and the target."""
