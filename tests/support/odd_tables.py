"""Small synthetic input tables covering edge cases and invalid records."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
USERS = [LOWEST_ID, -7, 0, *range(1, 45), HIGHEST_ID]
ITEMS = [LOWEST_ID, -3, 0, *range(101, 137), HIGHEST_ID]
SCORES = [0.5, 1.0, 1.0, 2.0, 2.0, 3.0, 3.7, 4.0, 4.0, 5.0, 5.0, 0.0, -0.0, -1.0, -2.0]
INVALID_SCORES = [None, nan, inf, -inf]

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
APRIL = datetime(2026, 4, 1, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)

# Synthetic input lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "user item score",
    "1 101",
    " 1 101 2",
    "1  101 2",
    "1\t101\t2",
    "1\N{NO-BREAK SPACE}101 2 3",
    "\N{BYTE ORDER MARK}1 101 2",
    "1.0 101 2",
    f"{HIGHEST_ID + 1} 101 2",
    "1 101 3,5",
    "1 101 NaN",
    "1 101 1e60",
    "1 101 2f",
    "+1 0101 .5E1 more fields",
    "2 102 5.",
    f"{LOWEST_ID} {HIGHEST_ID} -1e-60",
]

_ID, _TIME = pa.int64(), pa.timestamp("us", "UTC")
_COLUMNS = {
    "interactions": dict(
        user_id=_ID,
        item_id=_ID,
        score=pa.float32(),
        occurred_at=_TIME,
        arrived_at=_TIME,
    ),
    "interaction_lines": dict(
        line_id=_ID, file_name=pa.string(), line=pa.string(), arrived_at=_TIME
    ),
    "preference_changes": dict(
        change_id=_ID,
        user_id=_ID,
        item_id=_ID,
        op=pa.string(),
        score=pa.float32(),
        changed_at=_TIME,
        arrived_at=_TIME,
    ),
    "feed_candidates": dict(
        user_id=_ID, feed=pa.string(), item_id=_ID, weight=pa.float64()
    ),
    "rec_requests": dict(
        request_id=_ID,
        user_id=_ID,
        basket=pa.list_(_ID),
        requested_at=_TIME,
        arrived_at=_TIME,
    ),
    "item_catalog": dict(
        item_id=_ID,
        title=pa.string(),
        category=pa.string(),
        tag_list=pa.list_(pa.string()),
        available=pa.bool_(),
        listed_at=_TIME,
    ),
    "user_accounts": dict(user_id=_ID, market=pa.string(), erase_requested_at=_TIME),
    "model_settings": dict(
        setting_id=_ID,
        num_recommendations=pa.int32(),
        boolean_data=pa.bool_(),
        min_item_rows=pa.int32(),
        min_user_prefs=pa.int32(),
        max_user_prefs=pa.int32(),
        max_neighbours=pa.int32(),
        profile_size=pa.int32(),
        min_cosine=pa.float64(),
    ),
    "orders": dict(o_orderkey=_ID, o_custkey=_ID),
    "lineitem": dict(l_orderkey=_ID, l_partkey=_ID, l_quantity=pa.float64()),
}

SETTINGS = [
    (1, 100, False, 1, 2, 500, 30, 30, 0.4),
    (2, 3, True, 1, 2, 500, 4, 3, 0.1),
    (3, 5, False, 20, 4, 12, 6, 5, 0.2),
    (4, 0, False, 1, 2, 500, 30, 30, 0.4),
    (5, 10, None, 1, 2, 500, 30, 30, 0.4),
    (6, 10, False, 1, 9, 3, 30, 30, 0.4),
    (7, 10, False, 1, 2, 500, 30, 30, nan),
    (8, 10, False, 1, 2, 500, 30, 30, 0.0),
    (9, 10, False, 1, 2, 500, 30, 30, 99.0),
]


def write_tables(output_dir, tables):
    """Write every input table; those missing from ``tables`` are empty."""
    for name, columns in _COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def make_edge_case_log():
    """Generate rows for the ``interactions`` table.

    Includes clustered user preferences, duplicates, invalid values and boundary timestamps.
    """
    rng = random.Random(1)
    events = []
    for user in USERS:
        offset = rng.randrange(0, len(ITEMS), 8)
        event_time = _random_timestamp(rng)
        for _ in range(rng.choice([1, 2, 6, 10, 14, 20, 50])):
            item = rng.choice(
                ITEMS[offset : offset + 8] if rng.random() < 0.85 else ITEMS
            )
            gap = rng.choice(
                [
                    timedelta(0),
                    timedelta(minutes=30),
                    timedelta(minutes=30) + ONE_MICROSECOND,
                ]
            )
            event_time = (
                _random_timestamp(rng) if rng.random() < 0.2 else event_time + gap
            )
            events.append((user, item, rng.choice(SCORES), event_time))
    for user, count in ((500, 500), (501, 501)):
        events += [
            (user, ITEMS[n % 4], 0.25 * (1 + n % 3), _random_timestamp(rng))
            for n in range(count)
        ]
    events += [(user, 900, 0.0, START) for user in USERS[:6]]
    events += [(3, 901, 250.0, START), (None, 101, 1.0, START), (1, None, 1.0, START)]
    events += [(2, 102, score, START) for score in INVALID_SCORES]
    events += [
        (4, 110 + n, 3.0, time)
        for n, time in enumerate([None, APRIL - ONE_MICROSECOND, APRIL])
    ]
    events += [(5, item, 2.0, START.replace(year=1969)) for item in (101, 102)]

    day = timedelta(days=1)
    delays = [
        timedelta(0),
        timedelta(seconds=5),
        day,
        day + ONE_MICROSECOND,
        20 * day,
        -2 * day,
    ]
    rows = [
        (*e, max(START, e[3] or START) + rng.choice(delays))
        for e in events + events[:200:5]
    ]
    return rows + rows[:200:9]


def write_edge_case_tables(output_dir):
    rng = random.Random(2)
    log = make_edge_case_log()

    def sample(*domains):
        return tuple(rng.choice(domain) for domain in domains)

    users = [*USERS[:12], None, 999]
    items = [*ITEMS[:16], None, 999]
    times = [row[4] for row in log[::40]]
    lines = EDGE_CASE_LINES + [
        f"{user} {item} {score}" for user, item, score, *_ in log[:500]
    ]
    ops = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", " delete", None]
    changes = [
        (
            n,
            *row[:2],
            *sample(
                ops,
                SCORES + INVALID_SCORES,
                [row[3], row[3], START, APRIL, None],
                times,
            ),
        )
        for n, row in enumerate(log[:60] * 3 + log[-120:])
    ]
    baskets = [
        None,
        [],
        [None],
        [101, 101, None],
        [999],
        ITEMS,
        *([i, 120] for i in ITEMS),
    ]
    requests = [(n, *sample(users, baskets, [*times, None], times)) for n in range(80)]
    tags = ["Jazz", " jazz ", "folk", "ÉTÉ", "été", "\tfolk", "", None, *"abcdef"]
    tag_lists = [None, [], *(rng.choices(tags, k=4) for _ in range(20))]
    titles = ["A title", "題", None]
    categories = ["books", "Books", "film", "games", "music", "unknown", None]
    catalog = [
        (item, *sample(titles, categories, tag_lists, [True, True, False, None], times))
        for item in [*ITEMS[1:], 901, 902, 903]
    ]
    catalog += [
        (2000 + n, None, "books", ["a", "b" if n < 300 else "z"], True, None)
        for n in range(501)
    ]
    markets = ["de", " DE ", "Österreich", "österreich", "", None]
    feed_names = ["search", "Search", "model"]
    erasure_times = [None] * 5 + [APRIL]
    feeds = [
        sample(users, feed_names, items, SCORES + INVALID_SCORES) for _ in range(300)
    ]
    feeds += [
        (700, "zero", 101, 0.0),
        (700, "negative", 101, -1.0),
        (700, "negative", 102, -4.0),
    ]
    write_tables(
        output_dir,
        {
            "interactions": log,
            "interaction_lines": [
                (n, f"f{n // 7}", x, *sample(times)) for n, x in enumerate(lines)
            ],
            "preference_changes": changes + changes[::7],
            "feed_candidates": feeds + feeds[::7],
            "rec_requests": requests + requests[::7],
            "item_catalog": catalog,
            "user_accounts": [
                (u, *sample(markets, erasure_times)) for u in [*USERS[2:], 501, 999]
            ],
            "model_settings": SETTINGS,
            "orders": [(n, *sample(users)) for n in range(40)],
            "lineitem": [
                sample(range(45), items, SCORES + INVALID_SCORES) for _ in range(200)
            ],
        },
    )


def _random_timestamp(rng):
    return START + timedelta(hours=rng.randrange(120 * 24))
