SELECT * FROM all_history
QUALIFY version = max(version) OVER (PARTITION BY source_table, primary_key)
