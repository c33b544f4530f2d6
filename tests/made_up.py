"""A small shop and film study full of awkward rows. Everything here is made up for the tests."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ratecraft.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

USERS = [-7, 0, *range(1, 68), 2**40, 2**62 + 1]
ITEMS = [-3, 0, *range(100, 144), 2**41, 2**62 + 3]
CATEGORIES = [
    "tour",
    "tour",
    "tour",
    "food",
    "Tour",
    " food ",
    "",
    None,
    "\U0001f305",
    "\uff21",
]
DESTINATIONS = ["Huế", "Huế", "Huế", "Huê\u0301", 'the "bay"', None]
WORDS = (
    "river cruise market temple night beach the and of café CAFÉ 4x4 wi-fi a_b 夜市 озеро x"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "the and of",
    'She said "go", then\nleft\\\r\nback\rslash ',
    "cafe\u0301\xa0river\U0001f305sun chef's ²³ #1",
]

# Deliberately corrupted uploads.
UPLOADS = [
    (
        "ratings",
        "\ufeffrating,user_id,activity_id\r\n4.5,1,2\r\n\r\nfive,1,2\r\n4,1\r\n,,\r\n.5,+1,-2",
    ),
    (
        "ratings",
        '\n"note",user_id,item_id,rating,timestamp\n"a,""b""\n\nc",1,2,3,2024-03-31 02:30:00\n'
        'x,"",2,1e1,\nx,1,2,3,2024-02-30 00:00:00\nx,1.0,2,3,\nx,99999999999999999999,2,3,\n'
        "x,1,2,NaN,\nx,1,2,3,2024-01-01\nx,1,2,3,,\n",
    ),
    ("ratings", "item_id,activity_id,Rating\nignored,7,3\n \n"),
    ("ratings", 'user_id\n""\n5\n'),
    ("ratings", "user_id,item_id,rating\n"),
    ("ratings", ""),
    ("ratings", None),
    (
        "catalog",
        "description,item_id,price,duration,category,destination\r\n"
        '" two\r\nlines, \\ ""q"" ",1,0,2.5, Tour ,\r\n'
        f'"{"long "" text, " * 20_000}",2,,,"","Huế"\r\n'
        'x,3,"1,5",2,a,b\r\nx,4,1,2,a\r\n"""",5,1,2,\\N,null',
    ),
    ("catalog", "\ufeff"),
    (
        "film",
        "1\t2\t3\t4\r\n\r\n0\t007\t9\t5\n1\t2\t3\n1\t2\t3\t4\t\n1\t2\t-3\t4\n \n1\t2\t3\t4",
    ),
    ("film", f"{'9' * 18}\t1\t1\t1\n{'9' * 19}\t1\t1\t1\n\u0661\t1\t1\t1\n"),
    ("film", None),
]


def write_tables(folder: Path, empty: bool = False) -> str:
    rng = np.random.default_rng(7)
    ratings = _ratings(rng)
    tables = {
        "activity_ratings": ratings,
        "rating_updates": _with_copies(_make_rating_updates(rng, ratings)),
        "activities": _make_listings(rng, [*ITEMS[:-1], 500, 501, None, *ITEMS[5:12]]),
        "activity_updates": _with_copies(_make_listing_updates(rng)),
        "score_requests": _with_copies(
            [
                (
                    n,
                    _random_choice(rng, [*USERS, None, 999]),
                    _random_item_id(rng),
                    None,
                )
                for n in range(300)
            ]
        ),
        "list_requests": _with_copies(_make_list_requests(rng)),
        "list_exclusions": [
            *((int(rng.integers(25)), _random_item_id(rng)) for _ in range(150)),
            *((3, item) for item in [*ITEMS, 500, 501]),
        ],
        "stop_words": [("the",), ("and",), ("of",)],
        "film_ratings": _make_film_ratings(rng),
        "film_users": [
            (user, int(rng.integers(7, 70)), "FM"[user % 2], f"job {user % 3}", "0000A")
            for user in range(2, 70)
        ],
        "source_files": [(file_id, *upload) for file_id, upload in enumerate(UPLOADS)],
    }
    return write_rows(
        folder, **{name: [] if empty else rows for name, rows in tables.items()}
    )


def write_rows(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to Parquet with rows in random order. Omitted tables are written empty."""
    rng = np.random.default_rng(0)
    for name, rows in (dict.fromkeys(SCHEMAS, ()) | tables).items():
        columns = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in columns)
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        records = [dict(zip(schema.names, row, strict=True)) for row in shuffled]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_skewed_ratings():
    """Generate ratings with 3 popular items, a user who rates items 0-59, and 40 lookalike users."""
    rng = np.random.default_rng(3)
    pairs = {(0, item) for item in range(60)}
    for user in range(1, 120):
        pairs |= {
            (user, popular_item) for popular_item in range(3) if rng.random() < 0.7
        }
        pairs |= {(user, int(item)) for item in rng.integers(3, 60, rng.integers(1, 5))}
    ratings = [(*pair, float(rng.integers(2, 11)) / 2) for pair in sorted(pairs)]
    return ratings + [
        (user, *item_rating)
        for user in range(200, 240)
        for item_rating in [(0, 5.0), (user, 2.0)]
    ]


def write_destination_preference_dataset(folder: Path) -> str:
    """Write 2,000 activities and ratings from 1,000 users who each prefer one of 100 destinations."""
    rng, ratings = np.random.default_rng(1), []
    for user in range(1000):
        user_ratings = {
            int(item): float(rng.integers(2, 4)) for item in rng.choice(2000, 12)
        }
        user_ratings |= dict.fromkeys(_some(rng, range(user % 100, 2000, 100), 5), 5.0)
        ratings += [(user, *item_rating) for item_rating in user_ratings.items()]
    listings = [(n, n, "tour", f"place {n % 100}", 9.0, 2.0, "") for n in range(2000)]
    return write_rows(
        folder,
        activity_ratings=_add_seq_and_timestamps(rng, ratings),
        activities=listings,
    )


def write_sparse_label_dataset(folder: Path, n_items: int = 600) -> str:
    """Write activities spread over 200 categories and 200 destinations, so few share a label."""
    rng = np.random.default_rng(2)
    listings = [
        (
            n,
            n,
            *(f"label {label}" for label in rng.integers(200, size=2)),
            *rng.random(2),
        )
        + (" ".join(f"word{word}" for word in rng.integers(150, size=14)),)
        for n in range(n_items)
    ]
    return write_rows(folder, activities=listings)


def write_dense_low_rank_dataset(folder: Path) -> str:
    """Write noisy rank-5 ratings for 6,000 users who each rate 15 of 100 activities."""
    rng = np.random.default_rng(3)
    latent_scores = rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 100)) / 5**0.5
    rating_matrix = np.clip(
        np.rint(3 + latent_scores + 0.5 * rng.normal(size=latent_scores.shape)), 1, 5
    )
    ratings = [
        (user, item, rating_matrix[user, item])
        for user in range(6000)
        for item in _some(rng, range(100), 15)
    ]
    return write_rows(folder, activity_ratings=_add_seq_and_timestamps(rng, ratings))


def write_skewed_user_dataset(folder: Path) -> str:
    """Write skewed data with one user who rates all 50,001 activities and one activity rated by all."""
    rng = np.random.default_rng(4)
    pairs = [(0, item) for item in range(50_001)]
    pairs += [
        (u, item) for u in range(1, 2200) for item in [0, *_some(rng, range(1, 200), 5)]
    ]
    ratings = [(*pair, float(rng.integers(1, 6))) for pair in pairs]
    requests = [
        (n, 3 * n, _random_choice(rng, [0, int(rng.integers(220))]), None)
        for n in range(740)
    ]
    return write_rows(
        folder,
        activity_ratings=_add_seq_and_timestamps(rng, ratings),
        score_requests=requests,
    )


def _add_seq_and_timestamps(rng, ratings):
    timestamps = (
        datetime(2024, 1, 1) + timedelta(minutes=int(n)) for n in rng.permutation(10**5)
    )
    return [
        (seq, *row, timestamp)
        for seq, (row, timestamp) in enumerate(zip(ratings, timestamps))
    ]


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _some(rng, choices, sample_size):
    return [choices[i] for i in rng.permutation(len(choices))[:sample_size]]


def _random_item_id(rng):
    return _random_choice(rng, [*ITEMS, ITEMS[0], ITEMS[0], None, 500, 999])


def _with_copies(rows):
    return rows + rows[::9]


def _random_timestamp(rng):
    if rng.random() < 0.03:
        return None
    return datetime(2023, 3, 26, 2, 30) + timedelta(
        days=7 * int(rng.integers(70)), microseconds=1
    )


def _random_rating(rng):
    if rng.random() < 0.06:
        return _random_choice(rng, [None, NAN, 0.0, 5.5, -1.0, INF])
    return _random_choice(rng, [1.0, 2.0, 2.5, 3.0, 3.3, 4.0, 4.0, 4.5, 5.0, 5.0])


def _ratings(rng):
    rows = []
    for i, user in enumerate(USERS):
        n_items = [1, 2, 4, 6, 9, 14, 22, 48][i % 8]
        for item in {ITEMS[0], *_some(rng, ITEMS, n_items)}:
            rating = 3.3 if i % 13 == 0 else _random_rating(rng)
            rows.append((user, item, rating, _random_timestamp(rng)))
    rows += [
        (user, item, _random_rating(rng), _random_timestamp(rng))
        for user, item, *_ in rows[::15]
    ]
    rows += [
        (None, ITEMS[1], 4.0, None),
        (1, None, 4.0, None),
        (None, None, None, None),
    ] * 2
    rows += [
        (800, ITEMS[2], 4.0, _random_timestamp(rng)),
        (801, ITEMS[2], None, None),
        (2, 700, 5.0, None),
    ]
    return [
        (7 * int(seq) - 50, *row) for seq, row in zip(rng.permutation(len(rows)), rows)
    ]


def _make_rating_updates(rng, ratings):
    pairs = [row[1:3] for row in ratings[::12]]
    pairs += [
        (_random_choice(rng, [*USERS[:30], 900, 901, None]), _random_item_id(rng))
        for _ in range(60)
    ]
    rows = [
        (*pair, _random_rating(rng), _random_timestamp(rng))
        for pair in pairs + pairs[::3]
    ]
    rows += [
        (*row[1:3], None, None) for row in ratings if row[1] == 10 or row[2] == 700
    ]
    rows += [(902, 998, 4.0, _random_timestamp(rng)), (903, ITEMS[3], None, None)]
    return [(int(seq), *row) for seq, row in zip(rng.permutation(len(rows)), rows)]


def _make_listings(rng, items):
    def random_number(high):
        if rng.random() < 0.05:
            return _random_choice(rng, [None, NAN, INF])
        return float(rng.integers(-1, high))

    def make_description(index):
        if index < len(EDGE_CASE_TEXTS):
            return EDGE_CASE_TEXTS[index]
        return " ".join(_random_choice(rng, WORDS) for _ in range(rng.integers(1, 9)))

    return [
        (
            3 * int(seq),
            item,
            _random_choice(rng, CATEGORIES),
            _random_choice(rng, DESTINATIONS),
        )
        + (random_number(90), random_number(6), make_description(i))
        for i, (seq, item) in enumerate(zip(rng.permutation(len(items)), items))
    ]


def _make_listing_updates(rng):
    return [
        *_make_listings(rng, [*ITEMS[:8], *range(600, 612), 600, 601, None]),
        (1000, 650, "spa", "Nowhere", 500.0, -9.0, "sauna river"),
        (1001, 651, "spa", "Nowhere", -1.0, -1.0, None),
        (1002, ITEMS[20], "tour", "Huế", None, 1.0, "withdrawn"),
    ]


def _make_list_requests(rng):
    sizes = [None, 0, -1, 3, 5, 2000]
    betas = [None, NAN, INF, 0.0, 1.0, 0.3, 1.7]
    users = [None, 999, 801, *USERS[:12]]
    return [
        (n, _random_choice(rng, users), sizes[n % 6], betas[n % 7]) for n in range(30)
    ]


def _make_film_ratings(rng):
    rows = []
    for user in range(1, 65):
        n_films = [3, 12, 21, 25, 33, 50][user % 6]
        for film in {1, 2, *_some(rng, range(3, 58), n_films)}:
            rows.append(
                (user, film, 3 if user == 9 else int(rng.integers(1, 6)), 10**9 + user)
            )
    return [(11 * int(seq), *row) for seq, row in zip(rng.permutation(len(rows)), rows)]
