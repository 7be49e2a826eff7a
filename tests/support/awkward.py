"""Generators for small random tables with many nulls, duplicates, ties, cycles and skewed keys.

All names, documents and amounts are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import Rows

NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Zoé",
    "Zoé",
    "Юрий",
    "\U0001d400da",
    "Ａda",
    "",
    'O"N\nB',
]
BAD_PRICES = [None, 0.0, -1.0, float("nan"), float("inf")]
BIRTHDAYS = [date(1980, 2, 29), date(1975, 12, 31), date(1990, 3, 1), None]
PEOPLE, BOOKS = 30, 60


class RandomDataGenerator(Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def mostly(self, value, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else value

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key: 1 about a third of the time, and occasionally orphaned."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 1)

    def day(self, start_date: date, days: int) -> date:
        return start_date + timedelta(self.randrange(days))

    def moment(self, start_date: date, days: int) -> datetime:
        midnight = datetime.combine(self.day(start_date, days), datetime.min.time())
        return midnight + timedelta(microseconds=self.choice([0, -1, 43_200_000_000]))

    def money(self, low: int, high: int, scale: int) -> Decimal:
        return Decimal(self.randint(low * 10**scale, high * 10**scale)).scaleb(-scale)

    def price(self) -> float | None:
        return self.mostly(self.randint(4, 400) / 4, *BAD_PRICES)

    def with_copies(self, rows: Rows) -> Rows:
        return (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )


def generate_portfolio_tables(rng: RandomDataGenerator) -> dict[str, Rows]:
    instruments = [
        {
            "instrument_id": n,
            "code": rng.maybe("é" * (7 + n)),
            "name": rng.maybe("n" * 30),
        }
        for n in range(7)
    ]
    quotes = [
        {
            "instrument_id": rng.maybe(rng.choice([1, 1, 2, 3, 4, 6, 7])),
            "quote_date": rng.maybe(
                date(2018, 12, 29) + timedelta(38 * rng.randrange(31))
            ),
            "price": rng.price(),
            "booked_at": rng.moment(date(2020, 12, 31), 2),
        }
        for _ in range(200)
    ]
    trades = []
    for trade_id in rng.sample(range(-50, 5000), 900):
        trade_date = rng.choice(
            [rng.day(date(2018, 11, 1), 1200)] * 3 + [date(2021, 3, 31)]
        )
        trades.append(
            {
                "trade_id": trade_id,
                "instrument_id": rng.maybe(rng.key(6), 0.02),
                "trade_date": rng.maybe(trade_date, 0.02),
                "side": rng.mostly(rng.choice("BS"), None, "b", "X"),
                "qty": rng.mostly(rng.choice([1, 2, 3, 5, 5, 40]), None, 0, -3),
                "price": rng.price(),
                "booked_at": rng.moment(trade_date, rng.mostly(1, 1, 1, 200)),
            }
        )
    return {
        "instruments": instruments,
        "quotes": rng.with_copies(quotes),
        "trades": rng.with_copies(trades),
    }


def generate_client_tables(rng: RandomDataGenerator) -> dict[str, Rows]:
    persons = [
        {
            "person_id": n,
            "full_name": rng.mostly(rng.choice(NAMES), "f" * 257),
            "surname": rng.mostly(rng.maybe(rng.choice(NAMES)), "ы" * 50, "ы" * 51),
            "first_name": rng.maybe(rng.choice(NAMES)),
            "gender": rng.choice(["M", "F", "m", None]),
            "birthday": rng.choice(BIRTHDAYS),
            "death_date": rng.maybe(date(2020, 5, 5), 0.8),
            "user_name": {7: "twin", 8: "twin", 9: None, 10: "u" * 41}.get(
                n, f"user{n}"
            ),
            "firm_id": rng.maybe(rng.key(3), 0.4),
            "firm_name": rng.maybe(rng.choice(NAMES[:3]), 0.2),
            "firm_address": rng.maybe("1 High St", 0.3),
        }
        for n in range(1, PEOPLE + 1)
    ]
    id_docs = [
        {
            "doc_id": n,
            "client_id": rng.maybe(rng.key(PEOPLE)),
            "doc_date": rng.maybe(date(2012, 4, 10) + timedelta(6 * rng.randrange(4))),
            "doc_type": rng.choice(["P", "P", "P", "p", "PP", None]),
            "doc_number": rng.mostly(f"00{n}", None, "", "9" * 51),
            "doc_serial": rng.mostly(rng.choice(NAMES), None, "s" * 51),
        }
        for n in range(120)
    ]
    txn_dates = [date(2012, 4, day) for day in (12, 19, 20, 21, 24, 25, 26, 30)]
    txns = [
        {
            "txn_id": n,
            "client_id": rng.maybe(rng.key(PEOPLE)),
            "ts": rng.maybe(rng.moment(rng.choice(txn_dates), 1)),
            "txn_type": rng.choice(["C", "C", "D", "c", "CC", None]),
            "amount": rng.mostly(
                rng.money(-20, 500, 1), None, Decimal("99999999999999999.9")
            ),
            "currency": rng.mostly("RUB", None, "rub", "RUBL"),
        }
        for n in range(900)
    ]
    purchases = []
    for n in range(900):
        customer_id = rng.key(PEOPLE)
        base_amount = (
            Decimal("9000.1") if customer_id % 5 == 0 else rng.money(8000, 12000, 4)
        )
        purchases.append(
            {
                "purchase_id": 3 * n,
                "customer_id": customer_id,
                "amount": base_amount * rng.mostly(1, -1, -40, 2, 5, 20, 90),
                "ord_time": rng.moment(
                    *rng.choice([(date(2020, 12, 1), 420), (date(2021, 12, 31), 2)])
                ),
            }
        )
    return {
        "persons": persons,
        "id_docs": id_docs,
        "txns": txns,
        "purchases": purchases,
    }


def generate_library_tables(rng: RandomDataGenerator) -> dict[str, Rows]:
    books = [
        {
            "book_id": n,
            "title": rng.maybe(rng.choice(NAMES), 0.15),
            "author_id": rng.maybe(rng.key(PEOPLE)),
            "genre": rng.choice(
                ["Детективы", "Детективы", "детективы", "Travel", None]
            ),
            "cost": rng.maybe(
                Decimal(rng.choice(["5", "99999.99", "100000", "100000.01"]))
            ),
            "section_id": rng.maybe(rng.key(20)),
            "section_name": rng.maybe(rng.choice(NAMES), 0.3),
            "max_count": rng.maybe(rng.randint(0, 4), 0.5),
        }
        for n in range(1, BOOKS + 1)
    ]
    loans = []
    for _ in range(200):
        loan_date = rng.day(date(2018, 11, 1), 1200)
        loans.append(
            {
                "book_id": rng.maybe(rng.key(BOOKS)),
                "subscriber_id": rng.maybe(rng.key(PEOPLE)),
                "loan_date": rng.maybe(loan_date),
                "return_date": rng.maybe(
                    loan_date + timedelta(rng.choice([-5, 0, 1, 30, 31, 200]))
                ),
            }
        )
    return {"books": books, "loans": rng.with_copies(loans)}


def _generate_activity_attributes(rng: RandomDataGenerator) -> dict:
    return {
        "cp": rng.maybe(rng.randint(1, 3)),
        "year_start": rng.maybe(rng.randint(2018, 2021)),
        "year_stop": rng.maybe(rng.randint(2020, 2024)),
        "fin": rng.maybe(rng.money(-2, rng.choice([10, 40, 300]), 4)),
        "type_fin": rng.mostly(rng.choice([0, 0, 1]), None, 2),
    }


def _activities(rng: RandomDataGenerator) -> Rows:
    node_ids = rng.sample(range(2500, 2900), 240)
    rows: Rows = []
    for index, (m_id, node_id) in enumerate(
        zip(rng.sample(range(2400, 2800), 240), node_ids)
    ):
        # The first 70 nodes form a chain, the next 30 share a parent, and the rest attach randomly.
        if 0 < index < 100:
            parent = rows[-1] if index < 70 else rows[2]
        else:
            parent = rng.maybe(rng.choice(rows[100:][-8:] or [None]), 0.12)
        sibling_count = sum(
            parent is not None and r["mer_parent"] == parent["mer_node"] for r in rows
        )
        code = (
            f"{(parent['mer_code'] or '')[-30:]}.{sibling_count + 1}" if parent else "1"
        )
        name = parent["mer_name"] if parent and index % 14 else f"tree {index}"
        rows.append(
            {
                "m_id": m_id,
                "mer_name": rng.mostly(name, name, name, None, "shared")
                or rng.maybe("x", 0.5),
                "mer_code": rng.mostly(code, None, "", "1", "1.1", f"{code}0", "x."),
                "mer_parent": parent["mer_node"] if parent else rng.maybe(2900, 0.8),
                "mer_node": node_id,
                **_generate_activity_attributes(rng),
            }
        )
    for row in rows[20:65]:
        row["type_fin"] = 0
    by_node = {row["mer_node"]: row for row in rows}
    for row in rng.sample(rows[100:], 3):
        ancestor = row
        for _ in range(rng.randrange(4)):
            ancestor = by_node.get(ancestor["mer_parent"], ancestor)
        ancestor["mer_parent"] = row["mer_node"]
    return rows


_REQUEST_MIX = {
    "lookup": 12,
    "add_node": 14,
    "delete_node": 2,
    "set_budget": 20,
    "add_member": 12,
    "remove_member": 12,
    "replace_member": 22,
    "move_members": 10,
}


def _generate_requests(rng: RandomDataGenerator, activities: Rows, count: int) -> Rows:
    def generate_user_name() -> str | None:
        return rng.mostly(f"user{rng.randint(1, 4)}", None, "twin", "nobody")

    keys = [(row["mer_name"], row["mer_code"]) for row in activities]
    recent_keys, added_keys, rows = keys[-6:], [keys[-1]], []
    for n in range(count):
        (kind,) = rng.choices(list(_REQUEST_MIX), _REQUEST_MIX.values())
        activity_key, other_key = (
            rng.choice(rng.choice([keys, keys, recent_keys[-6:]])) for _ in range(2)
        )
        if kind == "delete_node":
            activity_key = rng.choice(keys[60:])
        if kind == "add_node":
            other_key = rng.mostly(
                rng.choice([other_key, rng.choice(added_keys[-3:])]), ("new", "0")
            )
            activity_key = rng.mostly(
                (other_key[0], f"{other_key[1]}.{rng.randint(5, 7)}"),
                activity_key,
                (None, "1"),
            )
            added_keys.append(activity_key)
        recent_keys += [activity_key, other_key]
        other_key = other_key if kind in ("add_node", "move_members") else (None, None)
        rows.append(
            {
                "request_id": 2 * n if rng.random() < 0.95 else 2 * n - 21,
                "kind": kind,
                **dict(
                    zip(
                        ("mer_name", "mer_code", "other_name", "other_code"),
                        activity_key + other_key,
                    )
                ),
                "user_name": generate_user_name(),
                "new_user_name": generate_user_name(),
                **_generate_activity_attributes(rng),
            }
        )
    return rows


def generate_tree_tables(
    rng: RandomDataGenerator, request_count: int = 800
) -> dict[str, Rows]:
    activities = _activities(rng)
    memberships = [
        {
            "mtu_id": 700 + n,
            "mer_id": rng.mostly(rng.choice(activities)["m_id"], None, 2800),
            "usr_id": rng.mostly(rng.randint(1, 4), None, None, 10, 99),
        }
        for n in range(300)
    ]
    return {
        "activities": activities,
        "activity_members": memberships,
        "activity_requests": _generate_requests(rng, activities, request_count),
    }


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = RandomDataGenerator(seed)
    return (
        generate_portfolio_tables(rng)
        | generate_client_tables(rng)
        | generate_library_tables(rng)
        | generate_tree_tables(rng)
    )
