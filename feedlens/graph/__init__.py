"""Follow graph analytics."""
