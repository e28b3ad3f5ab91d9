"""Distributed operators that tolerate heavily skewed keys."""
