"""End-to-end jobs that read and validate an input directory, then publish results and reports."""
