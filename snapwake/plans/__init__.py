"""Multi-step jobs that read and publish stored tables and are safe to rerun if interrupted."""
