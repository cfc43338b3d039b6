"""plans of sealframe."""
