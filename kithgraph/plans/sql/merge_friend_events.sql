SELECT u AS user_id, v AS friend_id, listed_at FROM edited_links
