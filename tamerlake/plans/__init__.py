"""Composite jobs and the (spark, root) entry point of every job."""
