SELECT * FROM changed_profiles
