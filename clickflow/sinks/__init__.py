"""Writers for rollup tables, log files and topic records."""
