"""Jobs that read the named tables from a folder and return DataFrames."""
