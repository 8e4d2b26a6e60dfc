"""Reports, joins and other transformations that take DataFrames and return DataFrames."""
