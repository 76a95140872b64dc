"""Execute load plans against a target, individually or as full migrations."""
