"""functions of sealframe."""
