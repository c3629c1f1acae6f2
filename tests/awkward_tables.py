"""Generate small edge-case tables with many ties, duplicates, nulls and unusual strings.

All names, addresses, passwords and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    " Ann ",
    "Anne",
    "Amn",
    "Zoë",
    "Zoë",
    "ZOË",
    "𝒜nn",
    'say "hi", twice',
    "x" * 150,
]
BAD_NUMBERS = ["", "12x", " 12", "+12", "0012", "-0", "12.0", "1e3", "$9.99", "١٢"]
BAD_NUMBERS += ["9" * 21, "2147483648", ".5", "1.234"]
ORDER_DATES = [None, "", "2022", "2022-1", "2022-02-30 00:00:00.0", "0000-00-00"]
ORDER_DATES += ["03/01/2022", "２０２２-01-01", "2022-12-31x"]
CRIME_DATES = [
    None,
    "",
    "unknown",
    "00/00/0000 00:00:00 AM",
    "02/29/2023 01:00:00 AM",
    "01/01/2023 13:00:00 PM",
    "01/01/2023 01:00:00 am",
    "01/01/2023 12:00:00 AM",
    "01/31/2023 12:00:00 AM",
    "01/31/2023 12:00:01 AM",
    "03/12/2023 02:30:00 AM",
    "11/06/2022 01:30:00 AM",
    "1/1/2023 01:00:00 AM",
]
STREETS = [None, "", "1 Main St", "1 MAIN ST ", '2 "High" St, Flat 3']
ZIPCODES = [None, "", "007", "007", " 007"]
COORDINATES = [None, -1, 0, 199, 200, -201, 2**31 - 1, -(2**31)]
STATUSES = [None, "", "OPEN", "open", "SHIPPED", "SHIPPED"]
CRIME_TYPES = [
    None,
    "",
    "THEFT",
    "THEFT",
    "THEFT",
    "theft",
    "ARSON",
    "OTHER, MINOR",
    "Ｚ",
    "𝒜",
    "Primary Type",
]
PLACES = [
    None,
    "",
    "RESIDENCE",
    "RESIDENCE",
    "RESIDENCE",
    "residence",
    "RESIDENCE YARD",
    "SHOP, SMALL",
]
AMOUNTS = [0.0, 0.1, 0.2, 0.3, 0.3, -0.25, -5.0, 10.0, 10.0, 999_999_999.99]
CUSTOMER_IDS = [-(2**63), -7, 0, *range(1, 36), 2**40, 2**53, 2**53 + 1, 2**63 - 1]
TIMESTAMP_FORMAT = "%m/%d/%Y %I:%M:%S %p"
CRIME_HEADER = "Record,Case,Date,Block,Code,Primary Type,Details,Place,Arrest,Domestic,District,X,Y,Updated"


class _EdgeCaseGenerator(random.Random):
    def customer(self, customer_id):
        email = self.choice(
            [
                None,
                "",
                " ",
                "A@x.example",
                " a@x.example",
                f"{self.randrange(25)}@x.example",
            ]
        )
        street = self.choice([*STREETS, f"{self.randrange(9)} Side St"])
        city_state_zip = (
            self.choice([None, "", "Town"]),
            self.choice([None, "", "ZZ"]),
            self.choice(ZIPCODES),
        )
        return (
            customer_id,
            self.choice(EDGE_CASE_STRINGS),
            self.choice(EDGE_CASE_STRINGS[2:7]),
            email,
            "(withheld)",
            street,
            *city_state_zip,
        )

    def order(self, order_id):
        day = datetime(2022, 11, 1) + timedelta(
            days=self.choice([0, 1, 30, 31, 61, 62, 120, 241, 242, 425, 426])
        )
        date_str = self.choice(
            [f"{day:%Y-%m-%d} 00:00:00.0"] * 4
            + [f"{day:%Y-%m-%d}", self.choice(ORDER_DATES)]
        )
        customer_id = self.choice(
            [1, self.choice(CUSTOMER_IDS[::2]), self.randrange(30, 45)]
        )
        return order_id, date_str, customer_id, self.choice(STATUSES)

    def item(self, item_id):
        price = self.choice(AMOUNTS)
        quantity = self.choice([1, 1, 1, 3, 0, -2, 2**31 - 1])
        order_id = self.choice([3, self.randrange(170), self.randrange(170)])
        return (
            item_id,
            order_id,
            self.randrange(14),
            quantity,
            self.choice([price, price, self.choice(AMOUNTS)]),
            price,
        )

    def crime(self):
        day_offset = self.choice([0, 300, 340, *range(360, 410)])
        event_time = datetime(2022, 2, 1) + timedelta(
            days=day_offset, hours=self.randrange(24)
        )
        date_str = self.choice(
            [event_time.strftime(TIMESTAMP_FORMAT)] * 3
            + ["03/01/2023 09:00:00 PM", self.choice(CRIME_DATES)]
        )
        flags = self.choice([None, True, False]), self.choice([None, True, False])
        coordinates = [
            self.choice([*COORDINATES, self.randrange(-900, 900)]) for _ in "xy"
        ]
        updated_on = self.choice(
            [
                datetime(2023, 3, 12, 2, 30),
                event_time + timedelta(hours=168, seconds=self.randrange(2)),
            ]
        )
        description_fields = (
            self.choice(CRIME_TYPES),
            self.choice(EDGE_CASE_STRINGS),
            self.choice(PLACES),
        )
        block = self.choice([None, "", "A", "A", "a", "B"])
        crime_id = self.choice([5, self.randrange(200), self.randrange(200)])
        return (
            crime_id,
            "K1",
            date_str,
            block,
            "01",
            *description_fields,
            *flags,
            self.choice([None, 1, 2]),
            *coordinates,
            updated_on,
        )

    def line(self, values):
        fields = [self.field(value) for value in values]
        corruption_case = self.randrange(24)
        if corruption_case < 3:
            fields[self.randrange(len(fields))] = self.choice(
                [*BAD_NUMBERS, '"', 'a"b', '""', '"12"', "Date", "TRUE"]
            )
        elif corruption_case == 3:
            fields = fields[: self.randrange(len(fields))]
        elif corruption_case == 4:
            fields += self.choice([[""], ["", ""], ["extra"], ["", "extra"]])
        return ",".join(fields)

    def field(self, value):
        if isinstance(value, datetime):
            return value.strftime(TIMESTAMP_FORMAT)
        text = (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    def line_table(self, records, extra=()):
        lines = [self.line(values) for values in records] + list(extra)
        lines += self.sample(lines, len(lines) // 5)
        self.shuffle(lines)
        line_ids = sorted(self.sample(range(-50, 5000), len(lines) - 2)) + [
            2**62,
            2**62 + 1,
        ]
        rows = [
            (line_id, f"file {index // 6}.txt", line)
            for index, (line_id, line) in enumerate(zip(line_ids, lines))
        ]
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table. Only the tables' key constraints are guaranteed to hold."""
    gen = _EdgeCaseGenerator(seed)
    customers = [gen.customer(customer_id) for customer_id in CUSTOMER_IDS]
    customers.append(
        (99, "two\nlines", "cr\rlf\r\n", "\\", '"', "\tx ", "#", "NULL", "\\N")
    )
    items = [gen.item(item_id) for item_id in range(2**33, 2**33 + 420)]
    items += gen.sample(items, 40) + [items[0]] * 60
    crimes = [gen.crime() for _ in range(700)]
    category_ids = [
        "1",
        "1",
        "1",
        "01",
        "2",
        "3",
        "4",
        " 2",
        "+2",
        "9",
        "n/a",
        "",
        None,
        "9" * 30,
    ]
    products = [
        (n + 2, category, gen.choice(EDGE_CASE_STRINGS), None, n % 4 * 2.5, "p.jpg")
        for n, category in enumerate(category_ids)
    ]
    categories = [
        (1, 1, "Kites"),
        (2, 1, None),
        (3, 9, "Kites"),
        (4, 2, ""),
        (5, 2, "Unused"),
    ]
    departments = [(1, "Yard"), (2, None), (3, "Empty")]
    catalog = {
        "products.txt": products,
        "categories.txt": categories,
        "departments.txt": departments,
    }
    catalog_lines = [
        (name, gen.line(row)) for name, rows in catalog.items() for row in rows * 2
    ]
    return {
        "retail_customers": customers,
        "retail_orders": [gen.order(order_id) for order_id in range(160)],
        "retail_order_items": gen.sample(items, len(items)),
        "retail_products": products,
        "retail_categories": categories,
        "retail_departments": departments,
        "crimes": crimes + crimes[:30],
        "customer_text": gen.line_table(
            gen.customer(gen.choice([1, 2, gen.randrange(60)])) for _ in range(160)
        ),
        "order_text": gen.line_table(
            gen.order(gen.choice([3, gen.randrange(200)])) for _ in range(220)
        ),
        "order_item_text": gen.line_table(
            [gen.item(2**33 + gen.randrange(380, 560)) for _ in range(300)] + items[:20]
        ),
        "crime_text": gen.line_table(
            (gen.crime() for _ in range(400)), extra=[CRIME_HEADER] * 3
        ),
        "catalog_text": [
            (line_id, *line) for line_id, line in enumerate(catalog_lines)
        ],
        "audited_orders": [
            (*gen.order(order_id), gen.choice([True, False, None]))
            for order_id in range(160)
        ],
        "audited_order_items": [gen.item(item_id) for item_id in range(300)],
    }
