SELECT * EXCLUDE (update_id) FROM version_scores WHERE update_id IS NULL
