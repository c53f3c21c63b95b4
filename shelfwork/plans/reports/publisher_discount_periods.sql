SELECT start_date, end_date
FROM discounts JOIN editions USING (isbn) WHERE editorial_name = 'Zarvelo'
