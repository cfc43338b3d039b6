"""streaming of sealframe."""
