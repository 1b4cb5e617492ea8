"""A small shop dataset of edge cases. All data, including the corrupt records, is synthetic.

Timestamps fall on a coarse grid with 1 ms of jitter, so ties and exact band and window boundaries
are common. Offsets are out of time order, keys span partitions, and one hot key accounts for a
third of each log.
"""

import json
from collections import Counter
from random import Random

from tests.shops import START_TIME, log_record

MINUTE, DAY = 60_000, 86_400_000

BOOKS = ["hot", "a", "A", "a ", "", "é", "é", "￮", "📚", "b", "c", "d", "gone", "new"]
EMAILS = [
    "hot@x.test",
    "ann@x.test",
    "ANN@x.test",
    " ann@x.test",
    "bo@x.test",
    "É@x.test",
    " ",
    "",
]
TEXTS = [
    "Plain",
    "None",
    "",
    "Letters, Diaries",
    'a "b" \\ c',
    "two\nlines",
    "\n{ x",
    "📖 Ünï",
]
CUSTOMER_FIELDS = (
    "first_name last_name gender street house_number zip city country".split()
)
WRONG_VALUES = [None, 7, 2**31, 2**63, 1.5, "7", True, [], ["x", 1], [None], {"x": 1}]


class _EdgeCaseGenerator(Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value, non_null_rate: float = 0.85):
        return value if self.random() < non_null_rate else None

    def time(self) -> int:
        """Return a time offset in ms near the start time or New York's spring DST transition."""
        base_ms = self.choice(
            [-DAY, -DAY, -30 * MINUTE, 0, 5 * DAY + 120 * MINUTE, 6 * DAY]
        )
        step_ms = self.choice([MINUTE // 2, 5 * MINUTE, 30 * MINUTE])
        return base_ms + self.randrange(6) * step_ms + self.choice([0, 0, 0, 1, -1])

    def log(self, count: int, make_fields) -> list[dict]:
        offsets, records = Counter(), []
        for _ in range(count):
            partition = self.skewed([0, 1, 5])
            offsets[partition] += (
                self.choice([1, 1, 1, 1, 2]) if self.random() < 0.97 else 20_000
            )
            is_resend = records and self.random() < 0.1
            record = (
                self.choice(records[-3:])
                if is_resend
                else log_record(self.time(), 0, **make_fields())
            )
            records.append(
                record | {"log_partition": partition, "log_offset": offsets[partition]}
            )
        self.shuffle(records)
        return records

    def book(self, non_null_rate: float = 1) -> dict:
        return {
            "title": self.maybe(self.choice(TEXTS), non_null_rate),
            "authors": self.maybe("Some One"),
            "categories": self.maybe(self.choice(TEXTS[:4])),
            "price": self.maybe(self.choice([100, 100, 250, 2**31 - 1]), non_null_rate),
        }

    def customer(self, non_null_rate: float = 1) -> dict:
        fields = dict.fromkeys(CUSTOMER_FIELDS, "x") | {
            "email": self.choice([self.choice(EMAILS), f"{self.randrange(40)}@x.test"]),
            "last_name": self.choice(TEXTS),
            "zip": str(self.randrange(5)),
            "city": self.choice(["Lyon", "lyon", ""]),
            "country": self.choice(["FR", "DE"]),
        }
        return {
            name: self.maybe(value, non_null_rate) for name, value in fields.items()
        }

    def change(self, images: list[dict]) -> dict:
        return {
            "op": self.maybe(self.choice("cud")),
            "before_row": self.maybe(self.choice(images), 0.7),
            "after_row": self.maybe(self.choice(images), 0.8),
            "origin": self.maybe({"binlog_file": "f", "binlog_pos": self.maybe(1)}),
            "ts_ms": self.maybe(5),
        }

    def damaged(self, value):
        """Return a copy of a JSON value with random parts dropped or given the wrong type."""
        if self.random() < 0.06:
            return self.choice(WRONG_VALUES)
        if isinstance(value, dict):
            return {
                k: self.damaged(v) for k, v in value.items() if self.random() > 0.04
            }
        return value

    def serialized(self, value) -> str:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        return self.choice(
            [text[:-1], text + " x", text + text, "", "null", "{}", *[text] * 24]
        )

    def files(self, make_entry) -> list[dict]:
        bodies = [[make_entry() for _ in range(self.randrange(8))] for _ in range(30)]
        names = [f"{self.choice(BOOKS)}{i}.json" for i in range(len(bodies))]
        return [
            {"file_name": n, "body": self.serialized(b)} for n, b in zip(names, bodies)
        ]

    def catalogue_entry(self):
        info = {
            "title": self.choice(TEXTS),
            "authors": self.sample(TEXTS, self.randrange(3)),
        }
        entry = self.damaged(
            {"id": self.choice(BOOKS), "volumeInfo": info | {"categories": ["C"]}}
        )
        amount = self.choice([1.005, 2.5, 1, 0, 19.99, -0.125, "3", None])
        with_price = {"saleInfo": {"listPrice": {"amount": amount}}}
        sale_info = self.choice(
            [{}, {"saleInfo": "none"}, with_price, with_price, with_price]
        )
        return entry | sale_info if isinstance(entry, dict) else entry

    def customer_entry(self):
        return self.damaged(
            {"id": self.choice([1, -2, 2**62]), "number": "007", **self.customer()}
        )

    def message(self) -> dict:
        text = self.choice(TEXTS)
        payloads_by_topic = {
            "interaction": {
                "id": "b",
                "title": text,
                "authors": text,
                "price": 1,
                "event": "x",
            },
            "purchase": {
                "purchaseId": "p",
                "customerId": 1,
                "bookIds": ["b"],
                "totalAmount": -1,
            },
            "payment": {
                "transactionId": "t",
                "referenceNumber": "",
                "timestamp": 1,
                "amount": 2,
            },
            "shipping": {
                "packet": "k",
                "timestamp": 2**40,
                "status": text,
                "price": "extra",
            },
            "schema-changes": {
                "databaseName": self.skewed(["shop", "Shop", ""]),
                "ddl": text,
                "source": {"file": "f", "pos": 4},
            },
            "payment-retry": {},
            "é/📚=c " * 50: {},
        }
        topic = self.choice(list(payloads_by_topic))
        payload = self.maybe(
            self.serialized(self.damaged(payloads_by_topic[topic])), 0.95
        )
        return {"topic": topic, "record_key": self.maybe("k"), "payload": payload}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each table, in no particular order."""
    gen = _EdgeCaseGenerator(seed)
    purchase_ids = [f"p{n}" for n in range(120)]
    packets = [*[f"k{n}" for n in range(40)], ""]
    customer_ids = [2**40, *range(-1, 28)]
    book_images = [gen.book(0.85) for _ in range(5)] + [{}]
    customer_images = [gen.customer(0.95) for _ in range(25)] + [{}]
    amounts = [100, 200, 350, 0, -100, 30_000, 30_001, 2**31 - 1, -(2**31)]
    statuses = [
        "underway",
        "underway",
        "delivered",
        "delivered",
        "lost",
        "Delivered",
        "returned",
    ]
    event_types = ["view", "view", "view", "cart", "cart", "cart", "order", "VIEW"]
    start_ms = int(START_TIME.timestamp() * 1000)

    def make_interaction() -> dict:
        return gen.book() | {
            "record_key": f"e{gen.randrange(900)}",
            "customer_email": gen.maybe(gen.skewed(EMAILS), 0.95),
            "book_id": gen.skewed(BOOKS),
            "event_type": gen.choice(event_types),
        }

    def make_purchase() -> dict:
        return {
            "purchase_id": gen.skewed(purchase_ids),
            "customer_id": gen.skewed([*customer_ids, 99]),
            "book_ids": [
                gen.skewed([*BOOKS, "stray", None]) for _ in range(gen.randrange(7))
            ],
            "packet": gen.maybe(gen.skewed(packets), 0.4),
            "total_amount": gen.choice(amounts),
        }

    def make_payment() -> dict:
        return {
            "transaction_id": f"t{gen.randrange(300)}",
            "reference_number": gen.skewed([*purchase_ids, "", " P7"]),
            "paid_ms": start_ms + gen.time(),
            "amount": gen.choice(amounts),
        }

    def make_shipment() -> dict:
        packet = gen.skewed([*packets, "stray"])
        status_ms = start_ms + gen.time()
        return {
            "packet": packet,
            "status_ms": status_ms,
            "status": gen.choice(statuses),
        }

    def make_book_change() -> dict:
        return {"book_id": gen.skewed(BOOKS), **gen.change(book_images)}

    def make_customer_change() -> dict:
        key = gen.skewed(customer_ids)
        return {
            "customer_id": key,
            **gen.change([*customer_images[key % 12 :: 12], {}]),
        }

    messages = gen.log(300, gen.message)
    return {
        "interactions": gen.log(700, make_interaction),
        "purchases": gen.log(300, make_purchase),
        "payments": gen.log(250, make_payment),
        "shipments": gen.log(250, make_shipment),
        "inventory_books": [{"book_id": key, **gen.book()} for key in BOOKS[:-2]],
        "crm_customers": [
            {"customer_id": key, **gen.customer()} for key in customer_ids[:-4]
        ],
        "book_changes": gen.log(90, make_book_change),
        "customer_changes": gen.log(90, make_customer_change),
        "catalog_files": gen.files(gen.catalogue_entry),
        "customer_files": gen.files(gen.customer_entry),
        "raw_messages": messages + messages[:20],
    }
