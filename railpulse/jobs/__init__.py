"""Batch jobs that write data: loads, table maintenance and publishing."""
