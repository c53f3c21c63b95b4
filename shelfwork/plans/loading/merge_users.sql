WITH winners AS (
    SELECT try_cast(uid AS BIGINT) AS id, name, nick, ccard AS card
    FROM users_raw
    WHERE regexp_full_match(uid, ' *\d{1,18} *')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY join_date DESC NULLS LAST, ccard DESC NULLS LAST, nick DESC NULLS LAST,
                 name DESC NULLS LAST)
)
SELECT w.*, u.expenses::DOUBLE AS expenses,
       CASE WHEN u.id IS NULL THEN 'inserted'
            WHEN w.name IS DISTINCT FROM u.name OR w.nick IS DISTINCT FROM u.nick
                OR w.card IS DISTINCT FROM u.card THEN 'updated'
            ELSE 'kept' END AS status
FROM winners w LEFT JOIN store_users u ON u.id = w.id
UNION ALL
SELECT id, name, nick, card, expenses::DOUBLE, 'kept' FROM store_users ANTI JOIN winners USING (id)
