SELECT seed.seq AS seed_seq, other.seq, other.title, score
FROM scores seed JOIN scores other USING (score)
WHERE seed.title = 'Tres inviernos en Ulvania'
