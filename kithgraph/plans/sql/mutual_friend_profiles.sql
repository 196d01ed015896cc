SELECT user_a, user_b, friends FROM named_mutuals WHERE user_a = 0 AND user_b = 1 AND named_count > 0
