WITH features(feature) AS (VALUES ('Libro de bolsillo'), ('Tapa dura'), ('ILUSTRADO'))
SELECT feature, id FROM features, store_users
EXCEPT
SELECT feature, user_id
FROM sold_copies JOIN editions USING (isbn) JOIN features ON contains(info, feature)
