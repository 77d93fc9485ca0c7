SELECT * FROM extract_incremental SEMI JOIN usable_changes USING (module, id)
