"""The session, shared storage and caching that everything else builds on."""
