"""Clean layer: typed, deduplicated records. Invalid records are repaired where possible, otherwise quarantined."""
