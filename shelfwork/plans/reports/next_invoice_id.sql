SELECT coalesce(max(invoiceid), 0) + 1 AS invoiceid FROM sold_copies
