"""End-to-end jobs: the shared warehouse, the named jobs, the refreshes and their reference SQL."""
