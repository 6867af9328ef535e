SELECT * FROM monthly_volume_by_type
