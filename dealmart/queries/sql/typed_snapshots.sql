SELECT * EXCLUDE (deal_name) FROM deal_snapshots
