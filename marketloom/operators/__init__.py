"""Table transforms: DataFrame-to-DataFrame functions that are independent of paths and table names."""
