"""End-to-end batch jobs that read, transform, check and write."""
