"""Small tables full of awkward rows. All of it, the damaged lines too, is made up for the tests."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from shelfsight.sources.corpus import CLASS_FILES
from shelfsight.sources.tables import SCHEMAS
from tests.support import make_arrow_table

# Skewed keys: one user and one book each have about a third of the rows. "7" is both a user ID and an ISBN.
USER_IDS = (
    ["1"] * 16 + [str(n) for n in range(2, 28)] + ["", " 1", "01", "é", "e\u0301", None]
)
ISBNS = (
    ["001X"] * 12
    + [f"00{n}" for n in range(20, 38)]
    + ["001x", "0-01X", "", "7", "😀", None]
)
RATING_VALUES = [0.0] * 6 + [1.0, 3.0, 5.0, 7.0, 7.5, 8.0, 8.0, 10.0, 11.0, -1.0, None]
LOCATIONS = [
    "porto, norte, portugal",
    " Porto , NORTE,Portugal",
    "braga, norte, portugal",
    "porto,\u00a0norte, portugal",
    "a, b, c, d",
    "nowhere",
    ",,",
    "",
    "\uffff",
    "😀",
    None,
]
AGES = [0, 9, 10, 34, 39, 230, -3, None, None]
AUTHORS = ["A. Reed", "a. reed", "B. Moss", "C. Vale", "\uffff", "😀", "", None]
FULL_NAMES = ["Ann Reed", " ann\u00a0 REED", "Bo Moss", "Bea Moss", "C."]
FULL_NAMES += ["É. Sá", "E\u0301va Sa\u0301"]
YEARS = ["1999", "2000", "0000", "0", "c. 1990", "1990\u0085", "١٩٩٠", "", None]
WORDS = {
    1: ["fun", "top", "Top", "été", "lovely", "<br", "😀😀😀", "well-made"],
    0: ["bad", "BAD", "sad", "dull", "für", "e\u0301t", "it's", "雨木石"],
    None: ["the", "a", "of", "film", "plot", "and", "/>", "one\ttwo"],
}
SEPARATORS = [" "] * 8 + [
    ", ",
    ".",
    "-",
    "  ",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1f",
    "\u200b",
]
MALFORMED_LINES = [
    "",
    " ",
    ";;",
    '"',
    '"1";"001X"',
    '"1";"001X";"5',
    '"1"x;"001X";"5"',
    '1";"001X";"5"',
    '"1";"001X";"7,5"',
    '"1";"001X";"5\u0085"',
    '"1";"001X";"5";',
    '"1";"001X";NULL',
    '"1";"001X";"1234567890"',
    '"2";"back\\";"6"',
    '"3";"a;""b""";"-0"',
    '"4";"User-ID and ISBN";"7"',
    '"";"";""5""',
    "5;001X;007",
    '\ufeff"1";"001X";"5"',
    "\ufeff1;001X;5",
    "\ufffe1;001X;5",
    '"0020";"Salt; ISBN";"B. ""Bo"" Moss";"";"";"";"";"";"extra"',
]
# Daylight saving time starts in New York that night, which must not affect timezone-naive timestamps.
START_TIME = datetime(2024, 3, 9, 23, 0)


def _generate_text(rng, label):
    if rng.random() < 0.1:
        return rng.choice(["", " ,.- ", "a of"])
    words = WORDS[None] * 2 + WORDS[0] + WORDS[1] + WORDS.get(label, []) * 2
    return "".join(
        rng.choice(words) + rng.choice(SEPARATORS) for _ in range(rng.randint(1, 25))
    )


def _generate_dump_lines(rng, table_name, header, rows):
    def quote_field(value):
        return '"' + ("NULL" if value is None else str(value)).replace('"', '""') + '"'

    lines = [";".join(map(quote_field, row)) for row in rows] + MALFORMED_LINES
    rng.shuffle(lines)
    bom_line = "\ufeff2;0020;6" + ";" * (header.count(";") - 2)
    # The second file's name sorts first, so name order differs from ingestion order.
    return _number_lines(
        {
            f"{table_name}=1%.csv": [header, *lines[::2]],
            f"{table_name} 0.csv": [bom_line, header, *lines[1::2]],
        }
    )


def _number_lines(lines_by_file):
    pairs = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return [(3 * position, *pair) for position, pair in enumerate(pairs)]


def _generate_timestamps(rng):
    """Return event and arrival times on a half-hour grid, or a microsecond off, to hit exact boundaries."""
    event_time = START_TIME + timedelta(
        minutes=30 * rng.randint(0, 12), microseconds=rng.choice([0, 0, 1])
    )
    event_time -= timedelta(days=rng.choice([0, 0, 0, 0, 3, 9, 10]))
    arrival_time = event_time + timedelta(hours=rng.choice([-1, 0, 0, 24, 25, 600]))
    return None if rng.random() < 0.05 else event_time, arrival_time


def generate_edge_case_rows():
    """Return edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice

    def generate_ratings(n):
        return [
            (choice(USER_IDS), choice(ISBNS), choice(RATING_VALUES)) for _ in range(n)
        ]

    def generate_users():
        user_ids = [choice(USER_IDS[14:]) for _ in range(40)] + ["1", "1", "unrated"]
        return [(user_id, choice(LOCATIONS), choice(AGES)) for user_id in user_ids]

    def generate_books():
        isbns = [choice(ISBNS[10:]) for _ in range(30)] + ["001X", "001X", "unrated"]
        return [
            (
                isbn,
                "Tides",
                choice(AUTHORS),
                choice(YEARS),
                choice(["North", "", None]),
                "s",
                "m",
                None,
            )
            for isbn in isbns
        ]

    def generate_review_event(n):
        return (
            n,
            choice(USER_IDS),
            choice(ISBNS),
            _generate_text(rng, n % 2) if n % 20 else None,
            *_generate_timestamps(rng),
        )

    def simulate_redelivery(rows):
        rows += rows[::5] + rows[:1] * 30
        rng.shuffle(rows)
        return rows

    labels = [choice([0.0] * 5 + [1.0] * 6 + [0.5, 2.0, None]) for _ in range(160)]
    splits = ["train"] * 5 + ["test"] * 3 + ["TRAIN", None]
    labels_by_file = {name: label for name, (_, label) in CLASS_FILES.items()}
    disconnected_ratings = [
        ("lone", "island", 9.0),
        ("lone", "isle", 2.0),
        ("other", "rock", 4.0),
    ]
    author_variant_books = [
        (isbn, "", name, *[None] * 5) for isbn, name in zip(ISBNS[11:], FULL_NAMES)
    ]
    return {
        "ratings": generate_ratings(900) + disconnected_ratings,
        "users": generate_users(),
        "books": generate_books() + author_variant_books,
        "reviews": [
            (
                3 * n - 40,
                None if n % 30 == 0 else _generate_text(rng, label),
                label,
                choice(splits),
            )
            for n, label in enumerate(labels)
        ],
        "rating_lines": _generate_dump_lines(
            rng, "ratings", '"User-ID";"ISBN";"Book-Rating"', generate_ratings(200)
        ),
        "user_lines": _generate_dump_lines(
            rng, "users", "User-ID;Location;Age", generate_users()
        ),
        "book_lines": _generate_dump_lines(
            rng, "books", '"ISBN";"T";"A";"Y";"P";"S";"M";"L"', generate_books()
        ),
        "review_lines": _number_lines(
            {
                name: ["\ufefffun a"] * 2
                + [_generate_text(rng, label) for _ in range(rng.randint(15, 25))]
                for name, label in {**labels_by_file, "TRAIN_POS.TXT": 0}.items()
            }
        ),
        "rating_feed": simulate_redelivery(
            [
                (n, *row, *_generate_timestamps(rng))
                for n, row in enumerate(generate_ratings(300))
            ]
        ),
        "review_feed": simulate_redelivery(
            [generate_review_event(n) for n in range(1, 80)]
        ),
    }


def write_tables(output_dir, rows_by_table):
    """Write every table to ``output_dir`` as Parquet. Tables with no rows given are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
