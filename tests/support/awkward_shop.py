"""Generate a small synthetic shop dataset consisting mostly of edge cases.

Values are sampled from short lists, so ties, duplicates, blanks and conflicts are common. All people,
emails, phone numbers and addresses here are made up for the tests.
"""

import random
from datetime import datetime, timezone

from tillhouse.sources.raw import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    SNAPSHOT_FIELDS,
)

BLANKS = [None, None, "", " ", "\t\xa0"]
TEXTS = [*BLANKS, "a", "a", "A", " a ", "b", "é", "\uffee", "\U0001f9e6", "unknown"]
AMOUNTS = [
    *[None, "", "n/a", "$28.00", "1,234.50"],
    *[
        "0",
        "0.005",
        "-0.005",
        "28.00",
        "28",
        "19.995",
        "8.3333333335",
        " 3.5\n",
        "1e2",
        "-4.25",
    ]
    * 2,
]
COUNTS = [None, "", "2.0", "1e1", "0", "-1", "+1", " 2 ", "1", "1", "1", "2", "3", "12"]
EMAILS = [*BLANKS, *(f"p{n}@shop.example" for n in range(24)), " P1@Shop.Example\xa0"]
STYLES = ["TEE", "tee", "Cap", "pin", "tote-bag", "sock", "", "é", "hood-xl", "old"]
SIZES = [
    "",
    "",
    "-XS",
    "-S",
    "-s",
    "-M",
    "-2XL",
    "-5xl",
    "-3xk",
    "-XXL",
    "-6x",
    "-xxxl",
]
GENERIC = ["Sticker", " greeting card ", "PIN", "tote_bag"]
NAMES = [
    *BLANKS,
    *[
        "Moon Tee",
        " moon  TEE ",
        "Moon Tee - X-Large",
        "Moon Tee (XL)",
        "Moon Tee 5X-Large",
    ],
    *[
        "Moon Tees",
        "Size M - Moon Tee",
        "SIZE 2xl-  Cap",
        "Size S -",
        "Cap XXXL",
        "Cap - Small",
    ],
    *["Sticker", "Cat Sticker", "Tote-Bag", "A Greeting Card", "月のうさぎ", "!", "ab"],
]
STATUSES = [None, "", "active", "Active", " active", "draft", "archived"]
BAD_TIMES = [None, "", "junk", "2024-02-30 10:00:00 -0500", "2024-03-05 10:00:00"]
DAYS = [
    "2023-12-31",
    "2024-1-1",
    "2024-02-29",
    "2024-09-30",
    "2024-10-01",
    "2024-12-30",
]
DAYS += [
    "2024-12-31",
    "2025-03-09",
    "2025-06-30",
    "2025-09-30",
    "2025-10-02",
    "2025-12-31",
]
PHONES = [
    *BLANKS * 12,
    "000-000-0000",
    "12345",
    *(f"(555) 010-00{n:02}" for n in range(40)),
]
EXPORT_TIMES = [datetime(2026, 1, day, tzinfo=timezone.utc) for day in (8, 15, 22)]
SNAPSHOT_TIMES = [
    datetime(year, month, 1, tzinfo=timezone.utc)
    for year, month in ((2024, 1), (2024, 10), (2025, 1), (2025, 7), (2026, 1))
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> str | None:
        if rng.random() < 0.15:
            return choice(BAD_TIMES)
        return f"{choice(DAYS)} {choice(['0:0:0', '19:00:00', '23:30:00'])} {choice(['-0500', '+0530'])}"

    def random_sku() -> str | None:
        sku = choice(STYLES) + choice(SIZES)
        return choice([sku, sku, sku, f" {sku}\n", choice(GENERIC), choice(BLANKS)])

    def make_order_line(num_orders: int) -> dict:
        money_fields = "subtotal shipping taxes total discount_amount refunded_amount lineitem_price"
        money_fields += " lineitem_compare_at_price lineitem_discount"
        return {
            **{field: choice(TEXTS) for field in ORDER_FIELDS},
            **{field: choice(AMOUNTS) for field in money_fields.split()},
            **{
                field: random_timestamp()
                for field in ("created_at", "paid_at", "fulfilled_at")
            },
            "cancelled_at": (
                random_timestamp() if rng.random() < 0.03 else choice(BAD_TIMES)
            ),
            "name": choice(["#", "#", "#", " #"]) + str(rng.randrange(num_orders)),
            "id": choice([None, "", "4.1E+12", "7", "7", "07", "10"]),
            "email": choice(EMAILS),
            "lineitem_quantity": choice(COUNTS),
            "lineitem_sku": random_sku(),
            "lineitem_name": choice(NAMES),
        }

    def make_variant() -> dict:
        money_fields = ("variant_price", "variant_compare_at_price", "cost_per_item")
        integer_fields = ("variant_inventory_qty", "variant_grams", "image_position")
        return {
            **{field: choice(TEXTS) for field in PRODUCT_FIELDS},
            **{field: choice([choice(AMOUNTS), "28.00"]) for field in money_fields},
            **{field: choice(COUNTS) for field in integer_fields},
            "handle": choice(["h", "H", "h2"]),
            "title": choice([choice(NAMES), None]),
            "variant_sku": random_sku(),
            "status": choice([choice(STATUSES), "active"]),
        }

    def make_customer(customer_id: int) -> dict:
        return {
            **{field: choice(TEXTS) for field in CUSTOMER_FIELDS},
            "customer_id": (
                f"'{customer_id}" if customer_id % 9 == 0 else str(customer_id)
            ),
            "email": choice([choice(EMAILS), f"q{customer_id}@shop.example"]),
            "phone": choice(PHONES),
            "default_address_phone": choice(PHONES),
            "total_spent": choice(AMOUNTS),
            "total_orders": choice(COUNTS),
        }

    def make_snapshot_row() -> dict:
        row = make_variant()
        return {
            **{field: row[field] for field in SNAPSHOT_FIELDS},
            "exported_at": choice(SNAPSHOT_TIMES),
        }

    def add_duplicates(rows: list[dict], key_field: str) -> list[dict]:
        """Add exact duplicates, plus near-duplicates with one non-key field resampled to test tie-breaking."""
        near_duplicates = []
        for row in rng.sample(rows, len(rows) // 2):
            field = choice([name for name in row if name != key_field])
            near_duplicates.append({**row, field: choice(rows)[field]})
        all_rows = rows + near_duplicates + rng.sample(rows, len(rows) // 10)
        return rng.sample(all_rows, len(all_rows))

    basket_lines = [
        {
            **make_order_line(1),
            "name": f"#outfit{order}",
            "lineitem_sku": style,
            "cancelled_at": None,
        }
        for order in range(12)
        for style in rng.sample(["tee", "cap", "sock", "old", "belt"], 4 + order % 2)
    ]
    order_reexports = [
        {**make_order_line(130), "exported_at": choice(EXPORT_TIMES)}
        for _ in range(120)
    ]
    order_reexports += [
        {**row, "lineitem_sku": f"NEW{choice(SIZES)}"} for row in order_reexports[:10]
    ]
    customer_reexports = [
        {**make_customer(customer_id), "exported_at": exported_at}
        for exported_at in EXPORT_TIMES
        for customer_id in rng.sample(range(70), 25)
    ]
    return {
        "shopify_orders": add_duplicates(
            [make_order_line(100) for _ in range(300)], "name"
        )
        + basket_lines,
        "shopify_products": add_duplicates(
            [make_variant() for _ in range(90)], "variant_sku"
        ),
        "shopify_customers": [make_customer(customer_id) for customer_id in range(60)],
        "order_reexports": add_duplicates(order_reexports, "name"),
        "customer_reexports": customer_reexports + rng.sample(customer_reexports, 10),
        "catalog_snapshots": add_duplicates(
            [make_snapshot_row() for _ in range(400)], "variant_sku"
        ),
    }
