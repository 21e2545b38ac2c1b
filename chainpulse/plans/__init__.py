"""Report plans: each builds one report DataFrame from source DataFrames."""
