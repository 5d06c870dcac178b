"""Jobs that read the raw tables by folder, and batch jobs that write tables."""
