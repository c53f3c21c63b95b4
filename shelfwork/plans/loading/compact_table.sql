SELECT * REPLACE (price::DOUBLE AS price) FROM sold_copies
