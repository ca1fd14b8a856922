"""Generate small versions of the standard tables, populated with edge cases.

All data is synthetic, including the names, addresses and corrupted lines.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.functions.fields import BYTE_ORDER_MARK
from tallyworks.functions.genres import GENRE_COLUMNS

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
LINES_SCHEMA = {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT}
NUMBERED_LINES_SCHEMA = {
    "line_id": LONG,
    "file_name": TEXT,
    "line_no": INT,
    "raw_line": TEXT,
}
SCHEMAS = {
    "ratings": {"user_id": LONG, "movie_id": LONG, "rating": INT, "rated_at": LONG},
    "rating_lines": LINES_SCHEMA,
    "movies": {"movie_id": LONG}
    | dict.fromkeys(["title", "release_date", "video_date", "url"], TEXT)
    | dict.fromkeys(GENRE_COLUMNS, INT),
    "movie_lines": {"line_id": LONG, "raw_bytes": pa.binary()},
    "user_requests": {"request_id": LONG, "user_id": LONG},
    "customer_orders": {"cust_id": LONG, "item_id": LONG, "amount_spent": pa.float32()},
    "order_lines": LINES_SCHEMA,
    "people": {"user_id": LONG, "full_name": TEXT, "age": INT, "friends": INT},
    "people_lines": NUMBERED_LINES_SCHEMA,
    "real_estate": {"sale_no": LONG}
    | dict.fromkeys(["transaction_date", "house_age", "distance_to_mrt"], DOUBLE)
    | {"convenience_stores": INT}
    | dict.fromkeys(["latitude", "longitude", "unit_price"], DOUBLE),
    "estate_lines": NUMBERED_LINES_SCHEMA,
    "access_log": {
        "line_id": LONG,
        "file_name": TEXT,
        "arrived_at": pa.timestamp("us", "UTC"),
        "raw_line": TEXT,
    },
}

NAN, INFINITY = float("nan"), float("inf")
MOVIE_IDS = [-3, *range(1, 180), 2**40, 2**40 + 2**32]
LOG_START = datetime.datetime(2024, 2, 29, 22, tzinfo=datetime.UTC)
SALES_HEADER = (
    "No,TransactionDate,HouseAge,DistanceToMRT,NumberConvenienceStores,"
    "Latitude,Longitude,PriceOfUnitArea"
)
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "007",
    "+7",
    "-0",
    " 7 ",
    "7.0",
    "7.",
    ".5",
    "1.005",
    "-1.005",
    "1.25e2",
    "1E-2",
    "1e999",
    "NaN",
    "Infinity",
    "7d",
    "0x10",
    "1_000",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "n/a",
    '"7"',
    ' "7" ',
    '" 7 "',
    '"7,5"',
    '""',
    '"7""',
    '"7',
    "3000000000",
]


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> str:
    """Write ``rows`` to Parquet as the standard table ``name`` and return its path."""
    schema = pa.schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir / f"{name}.parquet")


def write_empty_tables(data_dir: Path) -> None:
    """Write an empty version of every standard table."""
    for name in SCHEMAS:
        write_table(data_dir, name, [])


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every standard table with hot keys, nulls, duplicates and boundary values."""
    rng = random.Random(11)
    tables = {
        "ratings": _make_ratings(rng),
        "rating_lines": _make_line_rows("tsv", _make_rating_lines(rng)),
        "movies": _make_movies(rng),
        "movie_lines": list(
            enumerate(line.encode("latin-1") for line in _make_movie_lines())
        ),
        "user_requests": list(
            enumerate([1, 1, 2, 2**35, 2**35 + 2**32, 999_999, -1, 1])
        ),
        "customer_orders": _make_orders(rng),
        "order_lines": _make_line_rows("csv", _make_order_lines(rng)),
        "people": _make_people(rng),
        "people_lines": _make_numbered_line_rows(_make_people_files(rng)),
        "real_estate": _make_sales(rng),
        "estate_lines": _make_numbered_line_rows(_make_sales_files()),
        "access_log": _make_access_log(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def make_log_line(
    host="10.0.0.1",
    seconds=0.0,
    endpoint="/",
    status=200,
    size="5",
    offset_minutes=-300,
):
    """Build a Common Log Format line timestamped ``seconds`` after ``LOG_START``."""
    tz = datetime.timezone(datetime.timedelta(minutes=offset_minutes))
    timestamp = (
        get_arrival_time(seconds).astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")
    )
    return f'{host} - - [{timestamp}] "GET {endpoint} HTTP/1.1" {status} {size}'


def get_arrival_time(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``LOG_START``, rounded to the millisecond."""
    return LOG_START + datetime.timedelta(milliseconds=round(seconds * 1000))


def _make_line_rows(extension, lines):
    return [
        (line_id, f"part-{line_id % 3}.{extension}", line)
        for line_id, line in enumerate(lines)
    ]


def _make_numbered_line_rows(lines_by_file):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _make_ratings(rng):
    def make_row(user_id, movie_id):
        rating = rng.choice([5, 5, 5, 4, 4, 4, 4, 3, 2, 1, 0, -1, 10, None])
        return user_id, movie_id, rating, rng.choice([None, -5, 0, 100, 100, 200, 300])

    user_ids = [-1, *range(2, 90), 2**35, 2**35 + 2**32, None]
    popular_movie_ids = [*MOVIE_IDS[:14], *MOVIE_IDS[-2:], None]
    rows = [
        make_row(user_id, rng.choice(popular_movie_ids))
        for user_id in user_ids
        for _ in range(9)
    ]
    rows += [
        make_row(user_id, movie_id)
        for user_id in user_ids
        for movie_id in (1, 1, 1, 2, 2, 3, 3)
    ]
    rows += [make_row(1, rng.choice(MOVIE_IDS)) for _ in range(800)]
    chain_pairs = [
        (1000 + 3 * movie_id + n, movie_id)
        for movie_id in range(100, 125)
        for n in range(3)
    ]
    rows += [
        (user_id, movie_id + offset, 5, 1)
        for user_id, movie_id in chain_pairs
        for offset in (0, 1)
    ]
    rows += [(5, 4, 5, 7)] * 300
    return rows + [(500, 150, 0, 1), (500, 999, 3, 1), (501, 1, 2**31 - 1, 1)]


def _make_rating_lines(rng):
    lines = [
        f"{rng.choice([1, 2, 3, 5, 700, 701])}\t{rng.choice([*MOVIE_IDS[:9], 4000])}"
        f"\t{rng.randint(1, 5)}\t{rng.choice([-9, 100, 300, 400])}"
        for _ in range(120)
    ]
    for value in [*EDGE_CASE_NUMBERS, "9" * 20]:
        lines += [
            f"{value}\t1\t4\t9",
            f"3\t{value}\t4\t9",
            f"3\t1\t{value}\t9",
            f"3\t1\t4\t{value}",
        ]
    return lines + [
        "",
        "  ",
        "\t",
        "\t\t\t",
        "1\t2\t3",
        "1\t2\t3\t4\t",
        "1,2,3,4",
        "1\t2\t3\t4\r",
    ]


def _make_movies(rng):
    def make_row(movie_id):
        flags = [
            int(rng.random() < (0.7 if movie_id < 4 else 0.2)) for _ in GENRE_COLUMNS
        ]
        edge_case_flags = {
            6: [None, *flags[1:]],
            7: [2, *flags[1:]],
            8: [0] * 19,
            9: [None] * 19,
        }
        title = rng.choice([None, "", " Café ", f"Movie {movie_id}"])
        default_flags = [1, 1, *[0] * 17] if 20 <= movie_id < 40 else flags
        return (
            movie_id,
            title,
            "1999",
            None,
            None,
            *edge_case_flags.get(movie_id, default_flags),
        )

    return [make_row(movie_id) for movie_id in MOVIE_IDS if movie_id != 10]


def _make_movie_lines():
    flags = "|0|1" + "|0" * 17
    return [
        f"1|First try|||{flags}",
        f" 001 |Café \x85 ÿ|01-Jan-2000||{flags}",
        f'900|"Quoted| title"|||{flags}',
        f'901|"Open quote|||{flags}',
        f"902||||{flags}",
        f"2| padded |||{flags[:-1]}2",
        f"3|Loose flag|||{flags[:-1]} 1",
        f"4|No flag|||{flags[:-1]}",
        f"x|Bad id|||{flags}",
        "903|Short",
        "904",
        "",
    ]


def _make_orders(rng):
    amounts = [
        0.125,
        -0.125,
        1.005,
        0.0,
        9.99,
        250_000.01,
        -20.0,
        NAN,
        INFINITY,
        -INFINITY,
        None,
    ]
    customer_ids = [1] * 20 + [*range(2, 40), 2**35, None]
    rows = [
        (rng.choice(customer_ids), rng.choice([*range(14), None]), rng.choice(amounts))
        for _ in range(500)
    ]
    return (
        rows
        + [(1, item_id, 1.0) for item_id in range(300)]
        + [(n, 1, 5.0) for n in range(50, 55)]
    )


def _make_order_lines(rng):
    lines = [
        f"{rng.randint(1, 9)},3,{rng.randint(-500, 5000) / 100}" for _ in range(100)
    ]
    for value in EDGE_CASE_NUMBERS:
        lines += [f"{value},1,2.5", f"60,{value},2.5", f"61,1,{value}"]
    ties = [
        "70,1,0.1",
        "70,1,0.2",
        "69,1,0.3",
        "71,1,0.3",
        "72,1,1.005",
        "73,1,",
        "74,1,0.0000004",
    ]
    return (
        lines
        + ties
        + ["", "  ", ",", ",,", "7", "7,1", "7,1,2,x", "7;1;2", f"{'9' * 20},1,2"]
    )


def _make_people(rng):
    friend_counts = [None, -1, 0, 3, 3, 8, 2**31 - 1]
    ages = [None, 18, 18, 30, -1]
    rows = [(n, "A", rng.choice(ages), rng.choice(friend_counts)) for n in range(45)]
    return rows + [(100, None, 99, None), (101, "Moves away", 77, 4)]


def _make_people_files(rng):
    header = "userID,name,age,friends"
    valid_lines = [
        f"{rng.randint(1, 60)},B,{rng.choice([18, 40])},{n}" for n in range(50)
    ]
    rounding_tie_lines = [
        f"{200 + n},C,{age},{sign * (n == 0)}"
        for n in range(8)
        for age, sign in [(50, 1), (51, -1)]
    ]
    return {
        "a.csv": [
            BYTE_ORDER_MARK + header + "\r",
            *(line + "\r" for line in valid_lines),
            "\r",
            " \r",
        ],
        "b.csv": [
            header,
            *(f'{value},"Doe, ""J""",{value},5' for value in EDGE_CASE_NUMBERS),
            "101,D,18,1",
        ],
        "c.csv": [None, *rounding_tie_lines, "3,Short", "4,Long,20,2,extra"],
        "d.csv": [' userID ,"name",age,friends,note', "5,,,", "3000000000,,2,1.5"],
        "e.csv": [header],
    }


def _make_sales(rng):
    def make_row(sale_no):
        age = rng.uniform(-1, 40)
        distance = rng.uniform(0, 3000)
        n_stores = rng.randint(0, 9)
        price = 60 - age / 3 - distance / 100 + n_stores + rng.gauss(0, 2)
        return sale_no, 2022.5, age, distance, n_stores, None, NAN, price

    edge_cases = [
        (None, 1.0, 1, 5.0),
        (1.0, NAN, 1, 5.0),
        (INFINITY, 1.0, 1, None),
        (1.0, 1.0, None, 5.0),
    ]
    edge_cases += [(1.0, 1.0, 1, price) for price in (None, NAN, -INFINITY)] + [
        (0.0, 0.0, 0, 61.0)
    ] * 3
    edge_case_rows = [
        (2**40 + n, None, *values[:3], 0.0, 0.0, values[3])
        for n, values in enumerate(edge_cases)
    ]
    return [make_row(sale_no) for sale_no in range(-20, 280)] + edge_case_rows


def _make_sales_files():
    return {
        "a.csv": [
            BYTE_ORDER_MARK + SALES_HEADER + "\r",
            "1,2022.5,3,4.5,6,-1.5,2.5,40\r",
            "\r",
            "2,2022\r",
        ],
        "b.csv": [
            SALES_HEADER,
            *(
                f"{value},1,{value},2,{value},3,4,5,extra"
                for value in EDGE_CASE_NUMBERS
            ),
        ],
    }


def _make_access_log(rng):
    def make_random_entry(seconds):
        line = make_log_line(
            host=rng.choice(
                ["10.0.0.1", "10.0.0.1", "a.example", "A.example", "localhost"]
            ),
            seconds=int(seconds) - rng.choice([0, 0, 0, 3, 10, 60, 61, 600, 601, -1]),
            endpoint=rng.choice(["/", "/", "/", "/é", f"/page?{rng.randint(1, 15)}"]),
            status=rng.choice([200, 200, 200, 404, 500]),
            size=rng.choice(["0", "17", "250", "-", "3000000000", "9" * 20]),
            offset_minutes=rng.choice([-300, -210, 0, 330]),
        )
        return seconds, line

    valid_line = make_log_line()
    edge_case_lines = [
        "",
        " ",
        "worker restarted",
        valid_line[:30],
        valid_line + valid_line,
        f" {valid_line} ",
        valid_line + ' "-" "Agent 1"',
        valid_line + ' "" ""',
        valid_line.replace("Feb", "fEB"),
        valid_line.replace("Feb", "Mrz"),
        valid_line.replace("29/", "30/"),
        valid_line.replace("2024:17", "2024:25"),
        valid_line.replace(" HTTP/1.1", ""),
        valid_line.replace("-0500]", '-0500"x]'),
        f'a"b{valid_line}',
        valid_line.replace("GET / HTTP/1.1", "-"),
        valid_line.replace("GET /", "GET /a b"),
        "a.b." * 3000,
        make_log_line(seconds=365 * 86400),
        make_log_line(seconds=-365 * 86400),
        make_log_line(endpoint="/\N{REPLACEMENT CHARACTER}"),
        make_log_line(endpoint="/\N{GRINNING FACE}"),
    ]
    entries = [
        make_random_entry(rng.randrange(0, 90_000, 500) / 1000) for _ in range(300)
    ]
    entries += [make_random_entry(rng.randrange(5000, 12_000)) for _ in range(60)]
    entries += [(5, line) for line in edge_case_lines]
    # Gaps of exactly 30 minutes and 1 hour, and gaps 1 ms longer than each.
    entries += [
        (seconds, make_log_line("visit.example", seconds))
        for seconds in (0, 1800, 3600.001)
    ]
    entries += [
        (seconds, "sent again") for seconds in (100, 100, 3700, 7300, 10_900.001)
    ]
    # Sessions ending exactly 31 minutes, and 31 minutes plus 1 ms, before the last line with a host.
    entries += [
        (seconds, make_log_line(f"end{seconds}.example", seconds))
        for seconds in (12_139.999, 12_140, 14_000)
    ]
    # Late data from a stalled server: all lines from one minute arrive together, 10 minutes late.
    entries += [(3000, make_log_line(seconds=2400 + second)) for second in range(6)]
    entries += [(20_000, "no host here")]
    entries.sort(key=lambda entry: entry[0])
    return [
        (n, f"web{n % 2}.log", get_arrival_time(seconds), line)
        for n, (seconds, line) in enumerate(entries)
    ]
