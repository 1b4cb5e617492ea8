"""Customer profiles, identity resolution and data erasure."""
