SELECT id, invoiceid, user_id, isbn, s.price::DOUBLE AS price, discount_id, sale_date,
       book_id, editorial_name, language, info, e.price::DOUBLE AS list_price
FROM sold_copies s JOIN editions e USING (isbn)
