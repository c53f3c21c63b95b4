-- uses: lookup
SELECT * FROM lookup
