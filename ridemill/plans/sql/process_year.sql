SELECT * EXCLUDE (source_file) FROM cleaned_by_delivery
