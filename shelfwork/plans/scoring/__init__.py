"""Jobs that record reader scores and recommend books from them."""
