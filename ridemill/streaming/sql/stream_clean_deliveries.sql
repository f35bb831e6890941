SELECT * FROM cleaned_by_delivery
