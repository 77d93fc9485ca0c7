SELECT * FROM extract_incremental
