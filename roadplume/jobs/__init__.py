"""End-to-end jobs that read files and publish their results."""
