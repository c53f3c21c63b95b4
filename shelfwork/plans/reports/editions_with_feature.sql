SELECT * REPLACE (price::DOUBLE AS price) FROM editions WHERE contains(info, 'Libro de bolsillo')
