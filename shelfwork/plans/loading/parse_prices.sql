-- uses: listed_prices
SELECT * REPLACE (price::DOUBLE AS price) FROM listed_prices
