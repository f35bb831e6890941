SELECT * FROM cleaned_by_pickup
