-- uses: request_lines
WITH asked AS (SELECT nick, isbn FROM request_lines WHERE command = 'buy add')
SELECT 'price' AS kind, isbn AS key_value, NULL::BIGINT AS id, price::DOUBLE AS amount
FROM editions SEMI JOIN asked USING (isbn)
UNION ALL SELECT 'discount', isbn, id, discount FROM discounts SEMI JOIN asked USING (isbn)
UNION ALL SELECT 'user', nick, id, NULL FROM store_users SEMI JOIN asked USING (nick)
