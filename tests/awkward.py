"""Generators for small synthetic tables that cover edge cases in the input.

The data is skewed: one hot user, campaign and conversion each account for about a third of the
rows. It also has a heavily duplicated row, many tied timestamps, and ids that differ only in case,
whitespace or Unicode normalisation.
"""

import random
from pathlib import Path

from tests.support import add_parquet_file, make_impression, make_log_line
from touchledger.schemas import CONTEXT_FEATURES, LOG_SCHEMA

HEADER = "\t".join(LOG_SCHEMA.names)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "-1",
    "7",
    "07",
    "7 ",
    "10",
    "a",
    "A",
    "a|b",
    'say "x", y',
    "a -> b",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "long" * 700,
)

# Timestamps, in seconds, at the rounding boundaries of days and hours.
BOUNDARY_SECONDS = (
    0,
    1800,
    5400,
    19800,
    43200,
    43201,
    81000,
    81001,
    84600,
    129600,
    2_591_999,
)

# Deliberately malformed numbers, and valid numbers in unusual formats.
EDGE_CASE_NUMBERS = (
    "",
    " 1",
    "1 ",
    "+1",
    "-0",
    "-1",
    "2",
    "01",
    "1.",
    ".5",
    "1.5",
    "1e3",
    "1E+3",
    "1e-400",
    "1e400",
    "NaN",
    "inf",
    "0x1",
    "1d",
    "1_0",
    "\u0661",
    "0,25",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775809",
    "0" * 30 + "5",
)


def random_impression(rng: random.Random) -> dict:
    def random_id(prefix: str, cardinality: int) -> str | None:
        edge_case_id = rng.choice(EDGE_CASE_STRINGS)
        regular_id = f"{prefix}{rng.randrange(cardinality)}"
        return rng.choice([f"{prefix}-hot", edge_case_id, regular_id])

    timestamp = rng.choice([rng.choice(BOUNDARY_SECONDS), rng.randrange(2_592_000)])
    delay = rng.choice(
        [-50, 0, 3600, 604_800, 2_592_000, 2_592_001, rng.randrange(700_000)]
    )
    converts = rng.random() < 0.6
    return make_impression(
        timestamp=timestamp,
        uid=random_id("u", 250),
        campaign=random_id("c", 5),
        conversion=int(converts ^ (rng.random() < 0.05)),
        conversion_timestamp=(
            timestamp + delay if converts and rng.random() < 0.9 else -1
        ),
        conversion_id=random_id("o", 120) if converts else "-1",
        attribution=int(rng.random() < (0.5 if converts else 0.05)),
        click=rng.randrange(2),
        click_pos=rng.randrange(-2, 6),
        click_nb=rng.randrange(-1, 4),
        cost=(
            rng.choice([None, 0.0, -0.5])
            if rng.random() < 0.12
            else rng.randrange(1, 60) / 64
        ),
        cpo=rng.choice(
            [-1.0, 0.0, 0.018, 0.6, 0.5999999999999, rng.random(), rng.random()]
        ),
        time_since_last_click=rng.choice([-1, 0, rng.randrange(100_000)]),
        **{name: rng.choice(EDGE_CASE_STRINGS[:-1]) for name in CONTEXT_FEATURES},
    )


def generate_edge_case_tables(seed: int = 1, size: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows = [random_impression(rng) for _ in range(size)]
    duplicate_row = make_impression(
        timestamp=777, conversion=1, conversion_id="again", click=1
    )
    rows += [*rng.choices(rows, k=size // 20), *[duplicate_row] * (size // 8)]
    ids = rng.sample(range(2**40), len(rows))
    impressions = [
        {"impression_id": impression_id, **row} for impression_id, row in zip(ids, rows)
    ]
    return {
        "impressions": impressions,
        "impression_updates": _generate_updates(
            rng, ids[: size // 8] + list(range(size // 20))
        ),
        "conversion_orders": _generate_orders(rng, impressions),
        "raw_lines": _generate_raw_lines(rng, size // 3),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for name, rows in tables.items():
        add_parquet_file(data_dir, name, rows[: len(rows) // 2])
        add_parquet_file(data_dir, name, rows[len(rows) // 2 :])
    return data_dir


def _generate_updates(rng: random.Random, impression_ids: list[int]) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "batch_no": rng.randint(1, 3),
            "impression_id": rng.choice(impression_ids),
            **random_impression(rng),
        }
        for update_id in range(-len(impression_ids), len(impression_ids))
    ]
    return updates + updates[::10]


def _generate_orders(rng: random.Random, impressions: list[dict]) -> list[dict]:
    orders = {}
    for i, row in enumerate(impressions[::3]):
        order_id = (
            row["conversion_id"] if row["conversion_id"] is not None else f"unseen{i}"
        )
        orders[order_id] = {
            "conversion_id": order_id,
            "uid": row["uid"],
            "order_timestamp": row["timestamp"]
            + rng.choice([0, 1, 1800, 2_592_000, 2_592_001]),
            "revenue": rng.choice([None, 0.0, -3.0, 12.5, 40.0]),
        }
    return [*orders.values(), *list(orders.values())[::10]]


def _generate_raw_lines(rng: random.Random, size: int) -> list[dict]:
    numeric_columns = (
        "conversion",
        "conversion_timestamp",
        "click",
        "click_nb",
        "cost",
        "cpo",
    )

    def random_line() -> str:
        row = random_impression(rng)
        valid = make_log_line(**row)
        edge_case = make_log_line(
            **{**row, rng.choice(numeric_columns): rng.choice(EDGE_CASE_NUMBERS)}
        )
        malformed = rng.choice(
            [HEADER, "timestamp", "", valid[:40], valid + "\t", "-5" + valid]
        )
        return rng.choice([valid, valid, edge_case, malformed]) + rng.choice(
            ["", "", "\r"]
        )

    paths = (
        "log.tsv",
        "log.tsv",
        "big.csv",
        "in here/log v2.tsv",
        "OLD.TSV",
        "notes.txt",
        "tsv",
    )
    return [
        {
            "line_id": line_id,
            "delivery": rng.choice(["day_9", "day_10", "Day 1"]),
            "file_path": rng.choice(paths),
            "line_text": random_line(),
        }
        for line_id in rng.sample(range(2**40), size)
    ]
