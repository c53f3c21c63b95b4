-- uses: basket_lines
SELECT * REPLACE (price::DOUBLE AS price) FROM basket_lines
