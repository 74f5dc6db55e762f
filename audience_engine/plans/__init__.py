"""End-to-end jobs.  Each module exposes operators on DataFrames plus ``run_*`` functions
that read an input folder, write the job's tables and return its result DataFrame."""
