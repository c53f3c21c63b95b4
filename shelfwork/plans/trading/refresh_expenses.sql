SELECT id, name, nick, card, if(user_id IS NULL, expenses, total)::DOUBLE AS expenses
FROM store_users
LEFT JOIN (SELECT user_id, sum(price) AS total FROM sold_copies GROUP BY user_id) ON user_id = id
