SELECT user_id, sum(price)::DOUBLE AS total FROM sold_copies GROUP BY user_id
