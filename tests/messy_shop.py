"""Generate a small random retail dataset with frequent edge cases and data quality issues.

All names, addresses and malformed records are synthetic. Values are drawn from short lists to
produce duplicate keys, tied and boundary timestamps, and skew (one value in a third of the rows).
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.helpers import add_parquet_file, write_export

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
CUSTOMER_IDS = [*(f"C{n}" for n in range(30)), "c1", " C1", "C\uff21", "C\U0001f600"]
PRODUCT_IDS = [*(f"P{n}" for n in range(45)), "p1", "", "P\uff21", "P\U0001f600"]
ORDER_IDS = [f"O{n}" for n in range(120)]
TEXTS = [None, "", "  ", " Élan ", "élan", "\tÉlan", "Élan\u00a0", "Bo", "bo"]
STATUSES = [None, "", " paid ", "PAID", "payé", "shipped\t", "cancelled"]
AMOUNTS = [
    None,
    "-0.01",
    "0.00",
    "99999999.99",
    "100000000.00",
    *["9.99", "10.00", "250.50"] * 4,
]
EMAILS = [
    None,
    "",
    " ",
    " A@x.example",
    "a@x.example",
    *(f"{n}@x.example" for n in range(60)),
]
EVENT_TYPES = [None, "Purchase", "search", *["add_to_cart", "checkout", "purchase"] * 2]
ATTRIBUTES = [
    None,
    "null",
    "[1]",
    '"text"',
    "{}",
    '{"colour": "red", "size": 15.60, "wireless": true}',
    '{"Colour": " red", "size": "15.6", "ports": [1, 2], "box": {"h": 1}, "gone": null}',
    '{"size": 1e3, "gap": 2.5e-7, "count": 1000, "zero": 0.0, "quote": "a\\"b\\u00e9"}',
]
COMMIT_TIMESTAMPS = {
    1: "2026-09-08 23:55:00",
    2: "2026-09-11 00:00:00",
    4: "2026-09-11 12:05:00",
    5: "2026-09-12 23:55:00",
    10: "2026-09-14 23:59:00",
    11: "2026-09-14 23:59:30",
    12: "2026-09-15 00:00:01",
}
EDGE_CASE_TIMESTAMPS = [
    None,
    "2025-12-31 23:59:59.999999",
    "2026-03-08 02:30:00",
    "2026-08-15 23:59:59",
    "2026-08-16 00:00:00",
    "2026-09-14 23:00:00",
    "2026-09-15 00:00:00",
    "2026-09-15 00:00:00.000001",
]
CHANGE_LOG_TABLES = ("order_changes", "order_item_changes", "web_event_changes")


def generate_messy_shop(seed=7):
    """Return the generated rows for each export table, keyed by table name."""
    gen = _ShopGenerator(seed)
    orders = gen.many(gen.order, 150)
    items = gen.many(gen.item, 500)
    events = gen.many(gen.event_row, 900)
    return {
        "raw_customers": gen.many(gen.customer, 50),
        "raw_products": gen.many(gen.product, 60),
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_web_events": events,
        "order_changes": gen.log(orders, gen.order, key_length=1, idle_batch=4),
        "order_item_changes": gen.log(items, gen.item, key_length=2, idle_batch=5),
        "web_event_changes": gen.log(
            events, gen.event_row, key_length=0, idle_batch=11
        ),
        "order_extract": gen.choices(orders, k=130) + gen.many(gen.order, 20),
        "landing_customers": gen.many(gen.landed_customer, 80),
        "landing_files": list(gen.landed_files()),
    }


class IncrementalExport:
    """An export of the test dataset whose change logs start empty and are written incrementally."""

    def __init__(self, folder):
        tables = generate_messy_shop()
        self._logs = {name: tables.pop(name) for name in CHANGE_LOG_TABLES}
        self.folder = write_export(folder, **tables)

    def log(self, batch_ids, table_names=CHANGE_LOG_TABLES, part=slice(None)):
        """Append the given batches, or the ``part`` slice of their rows, to the named change logs."""
        for name in table_names:
            rows = [row for row in self._logs[name] if row[-2] in batch_ids]
            add_parquet_file(self.folder, name, rows[part])


class _ShopGenerator(Random):
    def many(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 8)

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def rarely(self, edge_cases, default):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def time(self):
        day = datetime(2026, 9, 14, 12) - timedelta(
            days=self.choice([0, 0, 0, 1, 7, 7, 8, 45])
        )
        timestamp = day + timedelta(
            minutes=30 * self.randrange(8), seconds=self.choice([0, 0, 1])
        )
        return (
            self.choice(EDGE_CASE_TIMESTAMPS) if self.random() < 0.2 else str(timestamp)
        )

    def customer(self):
        signup = self.choice(
            [None, "2025-12-31", "2026-08-01", "2026-09-15", "2026-09-16"]
        )
        city, first_name, last_name = self.choices(TEXTS, k=3)
        return (
            self.choice(CUSTOMER_IDS),
            city,
            self.choice(EMAILS),
            first_name,
            last_name,
            signup,
        )

    def product(self):
        tags = self.rarely([None], self.choices(TEXTS, k=self.randrange(4)))
        price = self.choice(AMOUNTS)
        attributes = self.choice(ATTRIBUTES)
        return (
            self.skewed(PRODUCT_IDS),
            *self.choices(TEXTS, k=3),
            price,
            attributes,
            tags,
        )

    def order(self):
        order_id = self.rarely(ORDER_IDS[:2], self.choice(ORDER_IDS))
        customer_id = self.rarely([None, "unknown"], self.skewed(CUSTOMER_IDS))
        return (
            order_id,
            customer_id,
            self.time(),
            self.choice(STATUSES),
            self.choice(AMOUNTS),
        )

    def item(self):
        order_id = self.rarely([None, "unknown"], self.skewed(ORDER_IDS))
        product_id = self.rarely([None, "unknown"], self.skewed(PRODUCT_IDS))
        quantity = self.choice([None, 0, -1, 10**13, *[1, 2, 3] * 4])
        return order_id, product_id, quantity, self.choice(AMOUNTS)

    def event(self):
        event_ts = self.time()
        if event_ts:
            event_ts = event_ts.replace(" ", self.choice("T ")) + self.choice(
                ["", "Z", "+02:00"]
            )
        context = {
            "ip": self.rarely([None, "2001:db8:" * 3], "192.0.2.1"),
            "referrer": self.choice(
                [None, "NULL", "ads", "Ads", "search", "é" * 50, "é" * 51]
            ),
        }
        fields = {
            "event_id": self.rarely(
                [None, "", "null", 17, True], f"E{self.randrange(300)}"
            ),
            "timestamp": self.rarely(
                ["yesterday", "2026-02-30", "2026-09-14", 5, ""], event_ts
            ),
            "event_type": self.skewed(["product_view", *EVENT_TYPES]),
            "product_id": self.rarely([None, 7], self.skewed(PRODUCT_IDS[:12])),
            "session_id": self.rarely([None], f"s{self.skewed(range(70))}"),
            "user_id": self.choice([None, self.skewed(CUSTOMER_IDS[:12])]),
            "device": self.choice([None, "mobile", "Mobile", "tablet", {"os": [1]}]),
            "context": self.rarely([None, "", "direct", [context]], context),
        }
        names = self.sample(list(fields), self.rarely([len(fields) - 1], len(fields)))
        record = {
            name.title() if self.random() < 0.01 else name: fields[name]
            for name in names
        }
        return self.rarely([None, 3, "text", [record], {}], record)

    def event_row(self):
        payload = json.dumps(self.event(), indent=self.choice([None, 1]))
        return (None if self.random() < 0.02 else payload,)

    def log(self, initial_rows, make_row, key_length, idle_batch):
        """Generate CDC records without tracking table state, so some deletes match no row."""
        seen_rows, changes = list(initial_rows[:60]), []
        for batch in (
            commit for commit in COMMIT_TIMESTAMPS.items() if commit[0] != idle_batch
        ):
            for _ in range(60):
                old = self.choice(seen_rows)
                new = make_row()
                change_type = self.randrange(4)
                if change_type == 0:
                    new = (*old[:key_length], *new[key_length:])
                    changes += [
                        (*old, "DELETE", True, *batch),
                        (*new, "INSERT", True, *batch),
                    ]
                else:
                    row, action = [(old, "DELETE"), (old, "INSERT"), (new, "INSERT")][
                        change_type - 1
                    ]
                    changes.append((*row, action, False, *batch))
                seen_rows.append(new)
        return self.sample(changes, len(changes))

    def landed_customer(self):
        customer_id, city, email, first_name, last_name, signup = self.customer()
        record = [customer_id, first_name, last_name, email, signup, city]
        if self.random() < 0.1:
            record[self.choice([0, 4, 5])] = self.choice(
                [None, "2026-02-30", "2026-9-1", "é" * 41]
            )
        return f"customers/{self.skewed(range(12))}.parquet", *record

    def landed_files(self):
        files = {
            "orders/empty.csv": "",
            "products/empty.json": "",
            "other/orders.csv": "a\n1\n",
        }
        for n in range(12):
            products = [self.landed_product() for _ in range(self.randrange(1, 5))]
            events = self.many(self.event, 8)
            files |= {
                f"orders/{n}.csv": self.csv(self.many(self.order, 8)),
                f"order_items/{n}.csv": self.csv(self.many(self.item, 8)),
                f"products/{n}.json": self.maybe_cut(
                    json.dumps(products if n else products[0])
                ),
                f"web_events/{n}.json": self.maybe_cut(json.dumps(events, indent=1)),
                f"web_events/{n}.jsonl": self.maybe_cut(
                    "\r\n\n".join(map(json.dumps, events))
                ),
            }
        for path, content in files.items():
            yield path, f"2026-09-15 0{self.randrange(6)}:00:00", content

    def landed_product(self):
        product_id, name, category, brand, price, attributes, tags = self.product()
        return {
            "product_id": self.rarely([None, 12], product_id),
            "name": self.rarely(["é" * 50, "é" * 51, "NULL"], name),
            "category": category,
            "brand": brand,
            "price": self.rarely(["free"], self.choice([price, 12, 1.005, -0.125])),
            "attributes": json.loads(attributes or "null"),
            "tags": self.choice([tags, tags, "lone", 5, [1, True, None]]),
        }

    def csv(self, records):
        def format_field(value):
            text = self.choice(["", "NULL", "null"]) if value is None else str(value)
            if self.random() < 0.02:
                text = self.choice(['a,"b"', "x" * 21, "2026-09-01", "7"])
            should_quote = "," in text or self.random() < 0.3
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        ragged = (
            self.rarely([record[:2], (*record, "extra"), ()], record)
            for record in records
        )
        lines = (",".join(map(format_field, record)) for record in ragged)
        return self.choice(["\n", "\r\n"]).join(["any,header", *lines, ""])

    def maybe_cut(self, text):
        return text[: len(text) // 2] if self.random() < 0.2 else text
