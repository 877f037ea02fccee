"""Input readers, and read/write access to the persisted layers."""
