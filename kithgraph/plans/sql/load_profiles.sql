SELECT * FROM export_profiles
