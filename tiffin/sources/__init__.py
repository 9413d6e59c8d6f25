"""Reading, importing and writing the stored tables and the raw order feed."""
