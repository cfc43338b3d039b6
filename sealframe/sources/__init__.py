"""sources of sealframe."""
