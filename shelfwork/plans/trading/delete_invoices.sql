SELECT * REPLACE (price::DOUBLE AS price)
FROM sold_copies ANTI JOIN (FROM store_requests WHERE command = 'buy del') USING (invoiceid)
