SELECT DISTINCT module, id, run_id
FROM deleted_feed JOIN known_modules USING (module)
WHERE id IS NOT NULL AND module != 'DealHistory'
