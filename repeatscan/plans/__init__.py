"""End-to-end jobs that compose the operators to build the report, its sheets and stored tables."""
