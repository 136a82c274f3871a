"""Composite jobs and the named queries built from them."""
