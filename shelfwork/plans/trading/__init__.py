"""Jobs that price and record sales, cancellations and discount campaigns."""
