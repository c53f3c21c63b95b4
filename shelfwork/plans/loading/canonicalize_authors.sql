SELECT * REPLACE (
    CASE
        WHEN author_name LIKE 'Ibrela Sovando%' THEN 'Ibrela Sovando Quiz'
        WHEN author_name LIKE 'Ordano Velquez%' OR author_name LIKE 'Ordano Vélquez%'
            OR author_name LIKE 'ORDANO VELQUEZ%' THEN 'Ordano Velquez-Brumar'
        WHEN author_name LIKE 'Nesiro Tarmo%' OR author_name LIKE 'Nésiro Tarmo%'
            OR author_name LIKE 'Tarmo de Zuel%' OR author_name LIKE 'Tarmo De Zuel%'
            OR author_name LIKE 'Tarmo Nesi%' OR author_name = 'TARMO DE ZUEL'
            THEN 'Nesiro Tarmo Zuel'
        WHEN author_name LIKE 'Ulmiel de Bron%' OR author_name LIKE 'Ulmiel De Bron%'
            OR author_name IN ('Ulmiel Brontaza', 'Ulmiel BRONTAZA QUEVEL',
                               'Mr Ulmiel de Brontaza', 'Ulmeil de Brontaza Quevel')
            THEN 'Ulmiel de Brontaza Quevel'
        ELSE author_name
    END AS author_name)
FROM books_raw
