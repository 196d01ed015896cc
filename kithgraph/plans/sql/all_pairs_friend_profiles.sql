SELECT * FROM named_mutuals WHERE named_count > 0
