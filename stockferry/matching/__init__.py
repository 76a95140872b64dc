"""Entity resolution for clients, producers and products across different spellings and keys."""
