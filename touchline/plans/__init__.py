"""Table-level jobs: read the exports from a folder, run an operator chain."""
