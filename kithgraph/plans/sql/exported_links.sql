SELECT u AS user_id, v AS friend_id FROM export_links
