"""operators of sealframe."""
