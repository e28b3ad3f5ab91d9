"""Financial, clinical and operational reports on the stored tables."""
