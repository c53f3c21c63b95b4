SELECT seq, book_id FROM scores WHERE score = 100
