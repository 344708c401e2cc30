"""Batch jobs that read tables, write new ones and publish them."""
