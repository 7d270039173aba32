"""The reports and jobs, one function per query, each returning a DataFrame."""
