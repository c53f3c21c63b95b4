"""A small test dataset with a skewed value in every key and edge cases in every column.

All names, card numbers and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

ISBNS = [f"{n:09d}X" for n in range(40)] + [
    "9780000000002",
    "0-1 2",
    "",
    "#1",
    "ñ1",
    "书1",
]
TITLES = [
    "El faro de Quelmara",
    "Tres inviernos en Ulvania",
    "Cuentos de Ombrelia",
    "cuentos de ombrelia",
    " Cuentos de Ombrelia ",
    "Café",
    "Café",
    "CAFÉ",
    '"Quoted" \\ 100%',
    "Tab\there",
    "Two\nlines",
    "",
    "～",
    "\U0001f4da",
    *(f"Tomo {n}" for n in range(12)),
]
AUTHORS = [
    "Ordano Velquez-Brumar",
    "Ordano Vélquez B.",
    "ordano velquez-brumar",
    "Velquez-Brumar, Ordano",
    "Ulmiel de Brontaza Quevel",
    "Ulmiel Brontaza",
    "Ulmiel Brontaza\n",
    "TARMO DE ZUEL",
    "TARMO DE ZUEL ",
    "Autor ",
    "",
    "...",
    "Ñúñez Á",
    "Nunez A",
    "Kai",
    "Kai",
    "\U0001f4da",
    None,
    *(f"Nombre {letter}{letter}" for letter in "abcdefghijkl"),
]
PUBLISHERS = [
    "Zarvelo",
    "Ediciones Brumalia ",
    "Ediciones Brumalia",
    "Łódź",
    "a\tb",
    "",
    None,
]
LANGUAGES = [
    "Inglés",
    "Francés",
    "inglés",
    "Inglés ",
    "A language with a long name",
    "",
    None,
]
INFOS = [
    "Libro de bolsillo",
    "Tapa dura_ILUSTRADO",
    "_Tapa dura__Tapa dura",
    "ilustrado",
    "",
    None,
]
FORMATS = [
    "Libro de cartón",
    "Libro de",
    "Libro de ",
    "Turtleback",
    "Turtleback ",
    "\x00",
    None,
]
NICKS = ["ana", "Ana", "ana ", "bo", "cy", "di", "", None]
PRICE_TEXTS = [
    "12,5",
    " 007.25 ",
    "0",
    "9999999999,99",
    "1,234",
    "1,",
    "-1",
    "3\n",
    "٣",
    "",
    None,
]
EDGE_CASE_IDS = [
    "007",
    " 3 ",
    "+3",
    "3.0",
    "1" * 18,
    "1" * 19,
    "4\n",
    "1 2",
    "٣",
    "uid ",
    "",
    " ",
    None,
]
EDGE_CASE_DATES = [
    "0000-00-00",
    " 0000-00-00",
    "0000-01-01",
    "0001-1-1",
    "1582-10-10",
    "9999-12-31",
    "2018-02-30",
    "2018-13-01",
    " 2018-1-7 ",
    "2018-01-07\n",
    "2018-01-07 10:30",
    "7-1-2018",
    "29-2-2018",
    "1-1-0000",
    "2018",
    "",
    None,
]
PAGES = [
    "12",
    " +012 ",
    "-2147483648",
    "2147483648",
    "9223372036854775808",
    "1.5",
    "5.",
    ".5e1",
    ".",
    "1e999",
    "NaN",
    "1d",
    "12 páginas",
    "12\n",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every export table, respecting unique and non-null key constraints."""
    rng = random.Random(seed)

    def pick_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_replace(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def make_date():
        typical_date = date(2018, 1, 1) + timedelta(
            pick_skewed(range(0, 420, 7)) + rng.choice([0, 0, 1, -1])
        )
        return maybe_replace(
            typical_date, [None, None, None, date.min, date.max, date(1969, 12, 31)]
        )

    def make_raw_date():
        return maybe_replace(str(make_date()), EDGE_CASE_DATES)

    def make_raw_isbn():
        return maybe_replace(
            pick_skewed(ISBNS),
            [None, " ", "ISBN ", ISBNS[1] + "  ", " " + ISBNS[1], "unlisted"],
        )

    def make_price():
        typical_price = f"{rng.randrange(5000) / 100:.2f}"
        return maybe_replace(typical_price, [None, None, "0", "-1.5", "9999999999.99"])

    book_ids = [*range(1, 31), -7, 2**40]
    user_ids = [*range(1, 16), 0, -3]
    invoice_ids = [*range(100, 150), None]
    publication_dates = ["2017-10-31", "2001-01-01", "1999-05-05", None]

    def make_request(seq):
        isbns = [make_raw_isbn() for _ in range(rng.choice([0, 1, 1, 2, 3, 9]))]
        return {
            "seq": seq,
            "command": rng.choice(
                ["buy add", "buy del", "sale", "score", "score", "Buy add"]
            ),
            "nick": maybe_replace(pick_skewed(NICKS), ["nobody"]),
            "isbns": maybe_replace(isbns, [None]),
            "invoiceid": pick_skewed([100, None, *range(130, 170)]),
            "discount": maybe_replace(10, [None, -5, 150]),
            "start_date": make_raw_date(),
            "end_date": make_raw_date(),
            "title": maybe_replace(pick_skewed(TITLES), [None, "No such book"]),
            "score": maybe_replace(pick_skewed([100, 1, 31, 70]), [None, 0, 101]),
        }

    requests = [make_request(seq) for seq in rng.sample(range(-20, 900), 220)]
    catalog = [
        (
            pick_skewed(AUTHORS),
            maybe_replace(pick_skewed(TITLES), [None]),
            rng.choice(FORMATS),
            rng.choice(PAGES),
            pick_skewed(PUBLISHERS),
            maybe_replace(
                pick_skewed(["0000-00-00", *publication_dates]), EDGE_CASE_DATES
            ),
            pick_skewed(LANGUAGES),
            make_raw_isbn(),
        )
        for _ in range(130)
    ]
    historical_sales = [
        (
            maybe_replace(str(pick_skewed(range(90, 160))), EDGE_CASE_IDS),
            maybe_replace(str(pick_skewed(range(1, 19))), EDGE_CASE_IDS),
        )
        + (make_raw_isbn(), make_raw_date())
        for _ in range(300)
    ]
    return {
        "books_raw": [*catalog, *catalog[:9], ("Autor", "Titulo"), ()],
        "prices_raw": [(make_raw_isbn(), pick_skewed(PRICE_TEXTS)) for _ in range(90)]
        + [("ISBN", "Precio"), ()],
        "users_raw": [("uid",)]
        + [
            (
                maybe_replace(str(pick_skewed(range(10, 22))), EDGE_CASE_IDS),
                pick_skewed(NICKS),
                rng.choice(["A", " b", None]),
            )
            + (
                rng.choice(["2011-09-09", "9", None]),
                rng.choice(["0000", "0001", None]),
                make_raw_date(),
            )
            for _ in range(50)
        ],
        "sales_raw": [
            *historical_sales,
            *[("101", "1", ISBNS[0], "2018-01-01")] * 150,
            (None, "5 2", ISBNS[2], "2018-01-08"),
            (),
        ],
        "books": [
            (id_, pick_skewed(TITLES), pick_skewed(publication_dates))
            for id_ in book_ids
        ],
        "book_authors": [
            (2 * n, pick_skewed([*book_ids, 99]), pick_skewed(AUTHORS))
            for n in range(70)
        ],
        "editions": [
            (isbn, pick_skewed([*book_ids, 99, None]), pick_skewed(PUBLISHERS))
            + (
                pick_skewed(["Belviro Gomelralzi", "Otra", None]),
                pick_skewed(LANGUAGES),
                make_price(),
                pick_skewed(INFOS),
            )
            for isbn in ISBNS[:28] + ISBNS[40:]
        ],
        "discounts": [
            (
                n,
                maybe_replace(pick_skewed(ISBNS), [None]),
                maybe_replace(rng.randrange(101), [-5, 150]),
                make_date(),
                make_date(),
            )
            for n in rng.sample(range(-5, 200), 90)
        ],
        "users": [
            (id_, rng.choice(["A", None]), pick_skewed(NICKS))
            + (rng.choice(["0000", "0" * 20, None]), make_price())
            for id_ in user_ids
        ],
        "sales": [
            (
                id_,
                pick_skewed(invoice_ids),
                pick_skewed([*user_ids[:-4], 77, None, None]),
                maybe_replace(pick_skewed(ISBNS), [None]),
            )
            + (
                make_price(),
                pick_skewed([None, *range(-5, 60)]),
                maybe_replace(pick_skewed([0, 1, 2]), [9, None]),
                make_date(),
            )
            for id_ in rng.sample(range(-50, 5000), 600)
        ],
        "scores": [
            (
                seq,
                pick_skewed(ISBNS),
                pick_skewed(TITLES),
                pick_skewed([100, 1, 31, 70, 71]),
                pick_skewed([*book_ids, 99]),
            )
            for seq in [
                -100_001,
                -100_000,
                99_999,
                100_000,
                *rng.sample(range(-20, 300), 90),
            ]
        ],
        "requests": requests + requests[:25],
    }
