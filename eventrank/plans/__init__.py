"""End-to-end jobs: reports over event tables and export files, and their sinks."""
