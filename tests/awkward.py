"""A small synthetic test snapshot covering the edge cases the table schemas allow.

It includes nulls in every nullable column, padded, empty and duplicate keys, one hot key per table, text that needs
escaping, and negative or sparse ids. All names, addresses and phone numbers are fictitious.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import DEFAULT_MEMBERS, PRIOR_RUN_TIME

PADDING = ["", "", "", "", " ", "\t", "\r\n", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x1f"]
TEXTS = [
    *("", " ", "NULL", "nan", "None", "NA", "007", "#note", "a,b", "x);"),
    *("line\nbreak", "cr\ronly", "both\r\nends\r\n"),
    *("kid's", "kid''s", "'''", '5" bag', '"', '""', '","'),
    *("back\\slash", "\\n", "tail\\", '\\"', "Écru 🎁", "\N{LINE SEPARATOR}"),
]
ITEMS = [
    *(f"BG-{number:03d}" for number in range(24)),
    "bg-001",
    "0042",
    "42",
    "A__1",
    "NA",
    "",
]
NAMES = [
    *("Acme", "ACME", "Ac me", "Caf\xe9 Loom", "Cafe\N{COMBINING ACUTE ACCENT} Loom"),
    *(
        "Wool  & Silk",
        "Wool-&-Silk",
        "wool & silk",
        "",
        " ",
        "O'Hara \\ Sons",
        "Мастерская",
    ),
    *(f"Shop {number}" for number in range(14)),
]
PHONE_SAMPLES = [
    "n/a",
    "12345",
    *(f"+999-555-01{n}" for n in range(9)),
    *(f"(999) 55501{n}" for n in range(30)),
]
STATUS_SAMPLES = [
    *["accepted"] * 8,
    *["pending", "rejected"] * 2,
    *(
        "Accepted",
        "pending ",
        "",
        "007",
        "9" * 18,
        "9" * 19,
        "4\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
]
NUMERIC_STRINGS = [
    *("1", "12", "12.00", " 7.5 ", "-3", "0", "2.125", "2.1255"),
    *("1,200", "12 pcs", "NaN", "1e3", "+4", ".5", "", " ", "9" * 12, "9" * 13, "5\n"),
]
WORDS = "felt wool silk bag rug lamp red blue small large hand made in the hills with care".split()
SAMPLE_DATES = [
    date(2021, 1, 1) + timedelta(days=offset)
    for offset in (0, 7, 8, 29, 30, 365, 400, 730, 910, 911, 1010)
]
RUN_TIMES = [
    PRIOR_RUN_TIME,
    datetime(2023, 11, 20),
    datetime(2023, 11, 20, 23, 59, 59),
    datetime(2023, 11, 21),
]
SHEET_TIMES = [
    datetime(2021, 1, 8),
    datetime(2021, 1, 8, 23, 59),
    datetime(2022, 1, 1, 9),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def padded(self, text):
        return (
            self.choice(PADDING) + text + self.choice(PADDING)
            if self.random() < 0.3
            else text
        )

    def text(self):
        return self.maybe(self.padded(self.choice(TEXTS)))

    def texts(self, count):
        return [self.text() for _ in range(count)]

    def item(self, hot_key_ratio=0.4):
        return (
            ITEMS[0]
            if self.random() < hot_key_ratio
            else self.padded(self.choice(ITEMS))
        )

    def name(self):
        return self.padded(self.choice(NAMES))

    def price(self):
        return self.one_of(
            ["0", "-1.50", "0.10", "2", "10", "10", "10", "12.34", "50", "999999999.99"]
        )

    def quantity(self):
        return self.one_of(["0", "-2", "0.001", "1", "1", "2", "2", "3", "7.125"])

    def audit(self):
        return self.choice([0, 0, 0, 2]), self.choice(RUN_TIMES), self.choice(RUN_TIMES)

    def with_repeats(self, rows):
        return [copy for row in rows for copy in [row] * self.choice([1] * 8 + [2, 4])]

    def numbered(self, rows):
        ids = [-(1 << 51)]
        while len(ids) < len(rows):
            ids.append(ids[-1] + self.choice([1] * 20 + [2, 70_000, 1 << 33, 1 << 50]))
        rows_with_ids = [(row_id, *row) for row_id, row in zip(ids, rows)]
        self.shuffle(rows_with_ids)
        return rows_with_ids


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    legacy_tables = _generate_legacy_tables(rng)
    tables = {
        **legacy_tables,
        "stock_sheet": _generate_sheet_rows(rng),
        **_generate_target_tables(rng, legacy_tables),
    }
    return tables | _generate_prior_run_tables(rng, tables)


def _generate_legacy_tables(rng):
    def make_product():
        return (
            rng.maybe(rng.item(0.1)),
            *rng.texts(3),
            rng.one_of(range(10)),
            rng.one_of(range(10)),
        )

    def make_producer():
        return rng.maybe(rng.name()), rng.text(), rng.one_of(PHONE_SAMPLES), rng.text()

    def make_receipt():
        return (
            rng.maybe(rng.item()),
            rng.one_of(producer_ids),
            rng.price(),
            rng.price(),
            rng.quantity(),
            rng.text(),
        )

    def make_shipment():
        return (
            rng.maybe(rng.item()),
            rng.one_of(STATUS_SAMPLES),
            rng.one_of(SAMPLE_DATES),
            rng.price(),
            rng.quantity(),
        )

    description_words = [rng.choice(WORDS) for _ in range(16)]
    near_duplicates = [
        (
            f"LM-{n}",
            "Lamp",
            " ".join(description_words[: rng.randint(8, 16)]),
            rng.text(),
            1,
            n % 9,
        )
        for n in range(20)
    ]
    products = [
        *(make_product() for _ in range(36)),
        *near_duplicates,
        (None,) * 6,
        ("LONG", "x", "it's \\ " * 4000, "", 1, 1),
    ]
    producers = rng.numbered([make_producer() for _ in range(30)])
    producer_ids = [row[0] for row in producers] + [producers[0][0]] * 15 + [404, 405]
    receipts = [make_receipt() for _ in range(260)] + [(None,) * 6] * 2
    shipments = [make_shipment() for _ in range(700)]
    return {
        "old_lookup": [
            (n, kind, rng.name() if n else None)
            for n in range(8)
            for kind in ("unit", "category")
        ],
        "old_product": rng.with_repeats(products),
        "old_producer": producers,
        "old_client": rng.with_repeats(
            [(rng.maybe(rng.name()), *rng.texts(2)) for _ in range(60)]
        ),
        "old_product_entry": rng.numbered(rng.with_repeats(receipts)),
        "old_shipping": rng.numbered(shipments),
    }


def _generate_sheet_rows(rng):
    def make_line():
        code = rng.one_of([rng.item(), rng.item(), f"BG-{rng.randint(0, 1200):02d}"])
        return (
            code,
            *rng.texts(2),
            rng.one_of(NUMERIC_STRINGS),
            rng.one_of(NUMERIC_STRINGS),
        )

    files = [rng.with_repeats([make_line() for _ in range(25)]) for _ in range(6)]
    files += [
        files[0][::-1],
        [tuple(cell or None for cell in row) for row in files[1]],
        files[2] + files[2][:1],
    ]
    lines = [
        (f"count_{9 - n}.csv", rng.choice(SHEET_TIMES), *row)
        for n, rows in enumerate(files)
        for row in rows
    ]
    return rng.numbered(lines)


def _generate_target_tables(rng, legacy_tables):
    def make_product(item_no, name, description, image_url, *_):
        key = rng.padded(item_no), rng.one_of(range(1, 5))
        return (
            *key,
            rng.choice([description, rng.text()]),
            image_url,
            name,
            1,
            *rng.audit(),
        )

    def make_party(party_id, kind):
        identity = (
            party_id,
            kind,
            rng.name(),
            rng.one_of(["acme", "shop-1", f"p{party_id}"]),
        )
        return *identity, *rng.texts(3), *rng.audit()

    def make_receipt_header(
        receipt_id, item_no, _producer, cost, _price, quantity, _location
    ):
        total = None
        if None not in (cost, quantity):
            total = rng.choice([f"{float(cost) * float(quantity):.5f}"] * 4 + [1, None])
        code = rng.choice(
            [f"{receipt_id}__{item_no}"] * 8 + [f"{receipt_id}__other", "BILL/7"]
        )
        return code, total, rng.one_of(range(31)), *rng.audit()

    def make_inventory_row():
        return rng.item(0.3), rng.quantity(), rng.price(), rng.text(), "", *rng.audit()

    lookups = [
        (n + 10, kind, f"code-{n}", rng.padded(name))
        for n, kind, name in legacy_tables["old_lookup"][2:9]
    ]
    lookups += [(n + 10, kind, code, name) for n, kind, code, name in lookups[:3]]
    migrated_products = [
        row
        for row in legacy_tables["old_product"]
        if row[0] is not None and rng.random() < 0.4
    ]
    return {
        "new_lookup": [*DEFAULT_MEMBERS, *lookups, (3, "unit", "None", "None")],
        "new_product": [make_product(*row) for row in migrated_products],
        "new_party": [
            make_party(n, kind)
            for n in range(-2, 20)
            for kind in ("producer", "client")
        ],
        "new_batch_entry": rng.numbered(
            rng.with_repeats(
                [
                    make_receipt_header(*row)
                    for row in legacy_tables["old_product_entry"][:90]
                ]
            )
        ),
        "new_inventory": rng.numbered([make_inventory_row() for _ in range(36)]),
    }


def _generate_prior_run_tables(rng, tables):
    def make_foreign_key(header_id):
        return rng.one_of([header_id] * 8 + [404, 1 << 60])

    def make_receipt_detail(header_id, code, *_):
        item_no = rng.one_of([code.partition("__")[2]] * 4 + [rng.item()])
        return (
            make_foreign_key(header_id),
            item_no,
            rng.price(),
            rng.quantity(),
            rng.text(),
            None,
            rng.price(),
        )

    def make_shipment_header(shipment_id, item_no, _status, shipped_date, *_):
        code = rng.choice(
            [f"{shipment_id}__{item_no}"] * 8 + [f"{abs(shipment_id)}__gone", "SHIP/7"]
        )
        return (
            code,
            shipped_date,
            False,
            "",
            rng.one_of([shipped_date, shipped_date, SAMPLE_DATES[0]]),
            rng.one_of([1, 1, 2]),
            1,
        )

    def make_shipment_details(header_id, code, *_):
        inventory_ids = [
            row[0]
            for row in tables["new_inventory"]
            if row[1] == code.partition("__")[2]
        ] or [404]
        quantity_and_price = rng.quantity(), rng.price()
        return [
            (
                make_foreign_key(header_id),
                rng.one_of(inventory_ids),
                *quantity_and_price,
            )
            for _ in range(rng.choice([0, 0, 1, 3]))
        ]

    def to_target_rows(rows):
        return rng.numbered([(*row, *rng.audit()) for row in rng.with_repeats(rows)])

    headers = to_target_rows(
        [make_shipment_header(*row) for row in tables["old_shipping"][:200]]
    )
    return {
        "prior_batch_detail": to_target_rows(
            [make_receipt_detail(*row) for row in tables["new_batch_entry"][:100]]
        ),
        "prior_shipping": headers,
        "prior_shipping_detail": to_target_rows(
            [detail for row in headers for detail in make_shipment_details(*row)]
        ),
    }
