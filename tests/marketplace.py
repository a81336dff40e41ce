"""A small synthetic marketplace dataset with frequent edge cases and data quality issues.

Values have low cardinality, so ties and boundary values are common. Any optional column may be
null, foreign keys may be orphaned, and every relationship has a hot key with a third of the rows.
"""

import random
from datetime import datetime, timedelta

ZIPS = ["01001", "1001", "01001-000", " 1001", "", "22222", "33333", "44444", "99999"]
CITIES = [
    "são paulo",
    "  SÃO PAULO ",
    "são paulo",
    "mogi-guacu d'oeste",
    "rio\t",
    " ",
    "a  b",
]
STATES = ["SP", " sp", "RJ", "mg ", "", "  "]
STATUSES = ["delivered"] * 8 + [
    " Delivered ",
    "delivered\t",
    "SHIPPED",
    "shipped",
    "invoiced",
    "approved ",
    "canceled",
    "unavailable",
    "created",
]
CATEGORIES = ["vasos", "VASOS", "cestos", "toldos", "redes", "velas", ""]
TRANSLATIONS = [
    ("vasos", "pots"),
    ("cestos", "pots"),
    ("toldos", None),
    ("redes", "hammocks"),
]
AMOUNTS = ["0", "0.01", "10.00", "10.02", "19.99", "250.50", "-10.00"]
MESSAGES = [
    "",
    "   ",
    "\n",
    "Ótimo, adorei!",
    "Veio quebrado.",
    "Não chegou; péssimo 😠",
    "e o",
]


def generate_edge_case_marketplace(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table and the change feed, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def choose_or_null(choices):
        return maybe_null(rng.choice(choices))

    def make_skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + 2)}"

    def make_address() -> tuple:
        return choose_or_null(ZIPS), choose_or_null(CITIES), choose_or_null(STATES)

    def make_timestamp(
        base_time: datetime, day_offsets: list[float]
    ) -> datetime | None:
        microseconds = rng.choice([0, 0, 250_000, 999_999])
        return maybe_null(
            base_time
            + timedelta(days=rng.choice(day_offsets), microseconds=microseconds)
        )

    def make_base_time() -> datetime:
        month = rng.choice([1, 2, 3, 5, 6, 7, 8, 11])
        return datetime(2023, month, rng.choice([1, 5, 12, 28]), rng.choice([0, 2]))

    def make_order(order_number: int) -> tuple:
        base_time = make_base_time()
        return (
            f"o{order_number}",
            maybe_null(make_skewed_key("c", 200)),
            choose_or_null(STATUSES),
            make_timestamp(base_time, [0]),
            make_timestamp(base_time, [-0.1, 0, 0.5]),
            make_timestamp(base_time, [0.25, 1, 4]),
            make_timestamp(
                base_time, [-1, 0, 3, 3.01, 10, 10.01, 13, 13.01, 17, 17.01, 40]
            ),
            make_timestamp(base_time, [10, 10, 10, -2]),
        )

    def make_review() -> tuple:
        base_time = make_base_time()
        return (
            maybe_null(make_skewed_key("r", 300)),
            maybe_null(make_skewed_key("o", 300)),
            choose_or_null([0, 1, 2, 3, 4, 4, 5, 5, 5, 6]),
            choose_or_null(["Bom", "Ruim"]),
            choose_or_null(MESSAGES),
            make_timestamp(base_time, [0]),
            make_timestamp(base_time, [-1, 3, 10, 17]),
        )

    def make_order_update(update_id: int) -> tuple:
        changed_at = datetime(2023, 11, 1) + timedelta(hours=12 * rng.randrange(20))
        extracted_at = changed_at + timedelta(hours=rng.choice([6, 24, 25, 300]))
        return (
            update_id,
            *make_order(int(make_skewed_key("", 150)) * 3),
            changed_at,
            extracted_at,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    measurements = [0.0, 1.5, 2.0, 30.0, 400.0]
    hot_order_timestamps = (
        "2023-03-01",
        None,
        "2023-03-03",
        "2023-03-09",
        "2023-03-12",
    )
    hot_order = ("o0", "c1", "delivered", *hot_order_timestamps)
    return {
        "geolocation": add_duplicates(
            [
                (
                    choose_or_null(ZIPS[:-1]),
                    choose_or_null([0.0, *[rng.gauss(-23, 0.3)] * 9]),
                    maybe_null(rng.gauss(-46, 0.3)),
                    choose_or_null(CITIES),
                    choose_or_null(STATES),
                )
                for _ in range(200)
            ]
        ),
        "category_translation": TRANSLATIONS,
        "customers": [
            (f"c{n}", maybe_null(make_skewed_key("u", 120)), *make_address())
            for n in range(200)
        ],
        "sellers": add_duplicates([(f"s{n}", *make_address()) for n in range(15)]),
        "products": add_duplicates(
            [
                (
                    f"p{n}",
                    choose_or_null(CATEGORIES),
                    maybe_null(9),
                    maybe_null(90),
                    maybe_null(1),
                )
                + tuple(choose_or_null(measurements) for _ in range(4))
                for n in range(40)
            ]
        ),
        "shop_orders": [hot_order, *map(make_order, range(1, 300))],
        "order_items": [
            (
                make_skewed_key("o", 300),
                n,
                maybe_null(make_skewed_key("p", 40)),
                maybe_null(make_skewed_key("s", 15)),
                make_timestamp(make_base_time(), [1]),
                choose_or_null(AMOUNTS),
                choose_or_null(AMOUNTS),
            )
            for n in rng.sample(range(-5, 795), 800)
        ],
        "order_payments": [
            (
                make_skewed_key("o", 300),
                n,
                choose_or_null(["voucher", "credit_card", "Credit_Card ", ""]),
                choose_or_null([0, 1, 6]),
                choose_or_null(AMOUNTS),
            )
            for n in range(600)
        ],
        "order_reviews": add_duplicates([make_review() for _ in range(600)]),
        "order_updates": add_duplicates([make_order_update(n) for n in range(400)]),
    }
