"""Small synthetic source tables that cover edge cases.

Every nullable column contains some nulls. Doubles include NaN, infinities, signed zeros and many
ties. Days and timestamps can be negative. The data is skewed: one user, one city, one search, one
impression's events and one row's duplicates each account for a large share of their table.
"""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from clickrank.settings import DAY, LOG_ORIGIN, WEEK

ITEMS = range(3_000_000_000, 3_000_000_700)
_SPECIAL_FLOATS = (math.nan, math.inf, -math.inf, 0.0, -0.0, None)
_INT_COLUMNS = ("day", "position", "grade", "revision")


def write_edge_case_tables(output_dir, seed=11):
    """Write all seven source tables."""
    rng = random.Random(seed)
    searches = [_search(rng, search_id) for search_id in range(1, 261)]
    impressions = _impressions(rng, searches[:220])
    tables = {
        "impressions": impressions,
        "searches": [{**search, "device": _device(rng)} for search in searches[5:-3]],
        "candidates": _candidates(rng, searches[220:]),
        "challenger_scores": _challenger_scores(rng, impressions),
        "feedback_events": _feedback_events(rng, impressions),
        "app_pages": _app_pages(rng),
    }
    for name, rows in tables.items():
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 3)
        )
        rng.shuffle(with_duplicates)
        _write(with_duplicates, output_dir / f"{name}.parquet")
    _write(
        [_listing(rng, item_id) for item_id in ITEMS[20:]],
        output_dir / "listings.parquet",
    )


def _write(rows, path):
    table = pa.Table.from_pylist(rows)
    fields = [
        f.with_type(pa.int32()) if f.name in _INT_COLUMNS else f for f in table.schema
    ]
    pq.write_table(table.cast(pa.schema(fields)), path)


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _number(rng, odd=0.08):
    return (
        rng.choice(_SPECIAL_FLOATS) if rng.random() < odd else rng.randint(-30, 30) / 8
    )


def _price(rng):
    if rng.random() < 0.01:
        return rng.choice(_SPECIAL_FLOATS)
    return rng.choice([None, -1.0, *[float(price) for price in range(40, 140, 5)]])


def _city(rng):
    return _maybe_null(rng, rng.choice([1, 1, 1, 2, 3, 4]))


def _device(rng):
    return rng.choice(
        ["phone", " Phone ", "DESKTOP", "tablet\t", "tablet", "tv", "", None]
    )


def _timestamp(seconds):
    return LOG_ORIGIN + timedelta(seconds=seconds)


def _listing(rng, item_id):
    return {
        "item_id": item_id,
        "city_id": _maybe_null(rng, rng.choice([1, 1, 2, 3, 9])),
        "quality": _number(rng),
        "price": _price(rng),
        "description": _maybe_null(rng, "a room"),
    }


def _search(rng, search_id):
    day = rng.choice([-8, -1, 0, 1, 7, 16, 17, 23, 24, 24, 25, 31])
    return {
        "search_id": search_id,
        "user_id": _maybe_null(
            rng, rng.choice([7, rng.randint(1, 15), rng.randint(1, 60)])
        ),
        "city_id": _city(rng),
        "day": day,
        "ts": _maybe_null(
            rng, day * DAY + rng.choice([-1, 0, 1, DAY - 1, rng.randrange(DAY)])
        ),
        "is_explore": _maybe_null(rng, rng.random() < 0.4),
    }


def _impressions(rng, searches):
    rows = []
    hot_searches = {10: {"day": 23}, 11: {"day": 24, "is_explore": True}}
    for search in searches:
        size = rng.choice(
            [1, 1, 2, 3, 5, 8, 12, 21] + [64, 65] * (search["search_id"] % 5 == 0)
        )
        items = [ITEMS[0], *rng.sample(ITEMS[1:90], size - 1)]
        if search["search_id"] in hot_searches:
            search = search | hot_searches[search["search_id"]]
            items = rng.sample(ITEMS, 520)
        rng.shuffle(items)
        for position, item_id in enumerate(items, start=rng.choice([1] * 9 + [0])):
            search_fields = (
                _search(rng, search["search_id"]) if rng.random() < 0.03 else search
            )
            rows.append(
                {
                    **search_fields,
                    "item_id": item_id,
                    "position": position - (rng.random() < 0.02),
                    "price": (
                        _price(rng)
                        if len(items) < 500
                        else rng.choice([None, 40.0, 80.0])
                    ),
                    "prod_score": _number(rng),
                    "clicked": _maybe_null(
                        rng, rng.random() < 0.15 + 0.5 / max(position, 1)
                    ),
                    "booked": _maybe_null(rng, rng.random() < 0.05),
                    "true_relevance": _number(rng),
                    "grade": rng.choice([0, 0, 0, 0, 0, 1, 1, 2, 2, 3, -1, None]),
                    "logged_at": _timestamp(
                        search_fields["day"] * DAY + rng.uniform(0, 3 * DAY)
                    ),
                }
            )
    # The last row is the one that `write_edge_case_tables` duplicates heavily.
    return [
        *rows,
        rows[0] | {"item_id": ITEMS[-1], "day": 25, "ts": 25 * DAY, "user_id": 7},
    ]


def _candidates(rng, searches):
    return [
        {
            "search_id": search["search_id"],
            "item_id": item_id,
            "price": 0.0 if index == 1 else _price(rng),
            "prod_score": _number(rng),
            "true_relevance": None if index == 2 else _number(rng),
        }
        for index, search in enumerate(searches)
        for item_id in rng.sample(
            ITEMS, 500 if index in (3, 4) else rng.choice([1, 4, 15, 70])
        )
    ]


def _challenger_scores(rng, impressions):
    keys = [
        (row["search_id"], row["item_id"]) for row in impressions if rng.random() < 0.85
    ]
    return [
        {
            "search_id": search_id,
            "item_id": item_id,
            "neural_score": _number(rng),
            "linear_score": _number(rng, odd=0.3),
            "rule_score": _maybe_null(rng, float(rng.randint(1, 5))),
        }
        for search_id, item_id in [(999, ITEMS[0]), *keys]
    ]


def _feedback_events(rng, impressions):
    events = []
    for event_id in range(600):
        impression = rng.choice(
            [impressions[-1], rng.choice(impressions), rng.choice(impressions)]
        )
        delay = rng.choice(
            [-1, 0, 1, WEEK, WEEK + 1, rng.randrange(WEEK), rng.randrange(WEEK)]
        )
        events.append(
            {
                "event_id": event_id,
                "search_id": _maybe_null(rng, impression["search_id"]),
                "item_id": impression["item_id"] + (rng.random() < 0.05),
                "kind": rng.choice(["click", "click", "booking", "save", "Click"]),
                "ts": _maybe_null(rng, (impression["ts"] or 0) + delay),
                "received_at": _timestamp(rng.uniform(-10 * DAY, 40 * DAY)),
            }
        )
    return events


def _app_pages(rng):
    def make_entry():
        fields = {
            "listing": rng.choice(["a", "A", "a ", "", "é", *"bcdefghijklmnop"]),
            "cents": rng.randint(-5, 20_000),
            "tapped": rng.random() < 0.3,
            "reserved": rng.random() < 0.1,
        }
        return _maybe_null(
            rng, {name: _maybe_null(rng, value) for name, value in fields.items()}
        )

    edge_times = [-1e9, -1e-6, 0, 1e-6, 0.999999, DAY - 1e-6, DAY]
    return [
        {
            "page_key": f"{'pP'[index % 2]}{index // 2}",
            "revision": revision,
            "visitor": rng.choice(
                ["default", "default", "v", "V", "v ", "x" * 3_000, "", None]
            ),
            "market": _city(rng),
            "shown_at": _maybe_null(
                rng, _timestamp(rng.choice([*edge_times, *[rng.uniform(0, WEEK)] * 9]))
            ),
            "arm": rng.choice(["explore", " EXPLORE ", "ranked", "explorer", None]),
            "results": _maybe_null(
                rng, [make_entry() for _ in range(rng.choice([0, 1, 3, 9]))]
            ),
            "uploaded_at": _timestamp(rng.uniform(0, WEEK)),
        }
        for index in range(160)
        for revision in rng.sample(range(-1, 4), rng.choice([1, 1, 2, 3]))
    ]
