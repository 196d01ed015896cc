"""Network reports, implemented as functions that take DataFrames and graphs and return DataFrames."""
