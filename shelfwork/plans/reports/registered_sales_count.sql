SELECT count(user_id) AS copies FROM sold_copies
