SELECT user_a, user_b, friends FROM export_pair_labels
