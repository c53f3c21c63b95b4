SELECT CASE WHEN regexp_full_match(uid, ' *\d{1,18} *') THEN uid::BIGINT END AS id,
       name, nick, ccard AS card, if(id IS NULL, 'bad_id', NULL) AS reason
FROM users_raw
WHERE uid IS DISTINCT FROM 'uid'
