"""Storage for job output: scratch tables, date-partitioned tables and batch-loaded tables."""
