"""Small source tables for the tests. All people, products and corrupted lines are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.plans.schemas import BRONZE_SCHEMAS, FEED_SCHEMAS, column_types

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

HOT_CUSTOMER_ID = 1
INT32_MAX = 2**31 - 1
CUSTOMER_IDS = [*range(1, 41), -7, 2**40]
LATE_CUSTOMER_IDS = [901, 902, 903, 904]
PRODUCT_NUMBERS = [
    *(f"P-{number}" for number in range(1, 15)),
    "P-é",
    "P-～",
    "P-\U0001f332",
]
FIRST_NAMES = [
    "Ana",
    " Ana ",
    "Anna",
    "ANA",
    "Änna",
    "\tBo",
    "Bo\u00a0",
    "梅",
    "",
    " ",
    None,
]
LAST_NAMES = [
    "Lind",
    "Lindt",
    "Lnd ",
    "Ström",
    "Strom",
    "\U0001d4d0b",
    "x" * 51,
    "",
    None,
]
CODES = ["M", "F", "S", " m", "f ", "s", "Male", "M\r", "\tS", "", None]
GENDERS = ["M", "F", "Male\r", " female ", "FE\nMALE", "\r", "x" * 21, "N/A", "", None]
COUNTRIES = [
    "DE",
    "germany\r",
    " US",
    "usa",
    "United States",
    "Perú\r\n",
    "a  b",
    " ",
    "\t",
    None,
]
BIRTHDATES = [
    *[date(1970, 3, 1)] * 4,
    *[date(1996, 2, 29)] * 2,
    *(date(1900, 1, 1), date(1923, 12, 31), date(1924, 1, 1), date(1500, 6, 1)),
    *(date(2025, 1, 1), date(2025, 1, 2), None),
]
EDGE_CASE_INT_DATES = [
    *(
        None,
        0,
        -20240101,
        5489,
        202401011,
        INT32_MAX,
        20230230,
        20011332,
        20240100,
        19000229,
    ),
    *(
        10000101,
        15821010,
        18991231,
        19000101,
        20240229,
        20250101,
        20500101,
        20500102,
        99991231,
    ),
]
EDGE_CASE_NUMBERS = [None, 0, -7, 40, INT32_MAX, -INT32_MAX - 1]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "٧",
        "-",
        '"7"',
        "7,7",
        "7\r",
        "soon",
    ),
    *(
        str(2**31),
        str(2**63),
        "2021.3.4",
        "2021-3.4",
        " 2021-03-04\r",
        "2021-02-30",
        "04/03/2021",
    ),
    *(
        "2021-03-04 24:00:00",
        "2021-03-04 23:59:59",
        "2021-03-04T10:00:00",
        "0001-01-01",
    ),
]


def write_table(output_dir: Path, table: str, rows: Iterable[Sequence[object]]) -> None:
    """Write one source table to ``output_dir`` as Parquet."""
    output_dir.mkdir(parents=True, exist_ok=True)
    data_types = column_types((BRONZE_SCHEMAS | FEED_SCHEMAS)[table])
    schema = pa.schema(
        {col: _ARROW_TYPES[data_type] for col, data_type in data_types.items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
    )


def write_tables(output_dir: Path, **tables: Iterable[Sequence[object]]) -> str:
    """Write every source table to ``output_dir``, empty unless its rows are given."""
    for table in BRONZE_SCHEMAS | FEED_SCHEMAS:
        write_table(output_dir, table, tables.get(table, ()))
    return str(output_dir)


def write_extracts(output_dir: Path) -> str:
    """Write one small CSV file per raw table, each in a subdirectory named after the table."""
    files = {
        "crm_cust_info": [
            "7,KD7,Anna,Lind,S,,2020-01-01",
            "7,KD7, Ana,Lind,M,,2021-01-01",
        ],
        "crm_prd_info": [
            "1,AA-AA-P-1,Tent,10,M ,2022-01-01,",
            "2,AA-AA-P-1,Tent,,M ,2023-01-01,",
        ],
        "crm_sales_details": [
            "SO1,P-1,7,20240105,20240105,20240105,,2,25",
            "SO2,P-404,7,0,20240105,20240105,9,1,",
            "SO3,cut off",
        ],
        "erp_cust_az12": ["NASKD7,1970-03-01,F"],
        "erp_loc_a101": ["KD-7,DE"],
        "erp_px_cat_g1v2": ["AA_AA,Tents,Dome,Yes"],
    }
    for table, lines in files.items():
        (output_dir / table).mkdir(parents=True)
        (output_dir / table / "part.csv").write_bytes(
            "\r\n".join(["header", *lines, ""]).encode()
        )
    return str(output_dir)


def make_sales_row(
    order: str | None = "SO1",
    product: str | None = "P-1",
    customer: int | None = 1,
    day: int | None = 20240105,
    quantity: int = 2,
    price: int = 25,
) -> tuple:
    """Build a raw sales row whose ship and due dates equal its order date."""
    return (order, product, customer, day, day, day, quantity * price, quantity, price)


def date_to_int(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


class _RandomDataGenerator(Random):
    def mostly(
        self,
        default: object,
        edge_cases: Sequence[object],
        edge_case_rate: float = 0.12,
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self, year: int, days: int) -> datetime:
        """Return a random timestamp from a small set of values, so that ties are common."""
        time_of_day = timedelta(seconds=self.choice([0, 0, 9 * 3600, 9 * 3600 + 0.5]))
        return datetime(year, 1, 1) + timedelta(days=self.randrange(days)) + time_of_day

    def with_repeats(self, rows: Iterable[tuple]) -> list[tuple]:
        rows = list(rows)
        rows += self.sample(rows, len(rows) // 12)
        self.shuffle(rows)
        return rows


def _generate_customer(rng: _RandomDataGenerator, customer: int | None) -> tuple:
    customer_number = rng.mostly(
        f"KD{customer}", [None, "", " ", "KD2", " kd3", "KD4 "], 0.25
    )
    created_at = rng.mostly(rng.moment(2020, 3), [None])
    values = [rng.choice(pool) for pool in (FIRST_NAMES, LAST_NAMES, CODES, CODES)]
    return (customer, customer_number, *values, created_at)


def _generate_product(rng: _RandomDataGenerator, version: int) -> tuple:
    product_number = PRODUCT_NUMBERS[version % len(PRODUCT_NUMBERS)]
    category = rng.mostly(
        ["AA-AA", "BB-BB", "CC-CC"][len(product_number) % 3], ["DD-DD", "ZZ-ZZ"]
    )
    return (
        rng.mostly(version, [None, 1, 2**40]),
        rng.mostly(f"{category}-{product_number}", [None, "", "AA", "AA-AA-"]),
        rng.choice(["Tent", " Tent", "Stove ", "寝袋", "y" * 60, "", None]),
        rng.mostly(rng.randrange(5, 40), [None, 0, -5, INT32_MAX], 0.25),
        rng.choice(["M ", "R ", "S ", "t", "X", "R\n", None]),
        rng.mostly(rng.moment(rng.choice([2022, 2023, 2024]), 2), [None]),
        rng.choice([None, datetime(2019, 12, 28), datetime(2030, 1, 1)]),
    )


def _generate_order_lines(
    rng: _RandomDataGenerator, order_number: str, customer_ids: Sequence[int]
) -> Iterator[tuple]:
    customer = HOT_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(customer_ids)
    order_date = date(2022, 11, 1) + timedelta(days=rng.randrange(790))
    bundle = PRODUCT_NUMBERS[:4] if rng.random() < 0.15 else []
    for product in [*bundle, *rng.sample(PRODUCT_NUMBERS, rng.randint(1, 3))]:
        line_dates = [
            order_date + timedelta(days=offset)
            for offset in (0, rng.randint(-1, 14), 12)
        ]
        quantity = rng.randint(1, 3)
        price = rng.mostly(100, [1, 90, 110, 5000])
        yield (
            rng.mostly(
                order_number, [None, order_number.lower(), f"{order_number} "], 0.04
            ),
            rng.mostly(product, [None, "", "p-1", " P-2", "P-404"], 0.06),
            rng.mostly(customer, [None, 2, 404], 0.04),
            *[
                rng.mostly(date_to_int(day), EDGE_CASE_INT_DATES, 0.08)
                for day in line_dates
            ],
            rng.mostly(quantity * price, EDGE_CASE_NUMBERS),
            rng.mostly(quantity, [None, 0, -1, 70_000]),
            rng.mostly(price, EDGE_CASE_NUMBERS),
        )


def _generate_saturday_sales() -> Iterator[tuple]:
    """Generate high-volume Saturday sales, with one day missing and one loaded three times."""
    for week, line_count in enumerate([25, 24, 26, 25, 0, 25, 78, 26, 24, 25]):
        day = date_to_int(date(2024, 3, 2) + timedelta(weeks=week))
        yield from (
            make_sales_row(f"M{week}-{line % 26}", "P-50", 3, day)
            for line in range(line_count)
        )


def _generate_customer_changes(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for change_id in rng.sample(range(1000), 260):
        customer = rng.choice(
            [*[HOT_CUSTOMER_ID] * 9, *CUSTOMER_IDS[:20], *LATE_CUSTOMER_IDS, None]
        )
        operation = rng.mostly(rng.choice("IIUUUD"), ["u", "X", " D"])
        # Use few distinct records so that many updates are no-ops.
        record = _generate_customer(_RandomDataGenerator(rng.randrange(3)), customer)
        if operation == "D" and rng.random() < 0.8:
            record = (customer, *[None] * 6)
        yield (change_id, operation, rng.moment(2025, 24), *record)


def _generate_nightly_extracts(rng: _RandomDataGenerator) -> Iterator[tuple]:
    for extract_day in (8, 2, 29, 15, 9):
        for order in rng.sample(range(280, 320), 18):
            for line in _generate_order_lines(
                rng, f"SO{order}", [2, 3, *LATE_CUSTOMER_IDS]
            ):
                yield (datetime(2025, 1, extract_day), *line)


def _generate_csv_lines(
    rng: _RandomDataGenerator, rows: Sequence[tuple]
) -> Iterator[str]:
    yield rng.choice(["id,name\r", "\ufeffa,b", "", "1,2"])
    for row in rows:
        fields = [
            "" if value is None else str(value).replace("\n", "") for value in row
        ]
        fields = [field.removesuffix(".500000") for field in fields]
        line = ",".join(rng.mostly(field, EDGE_CASE_FIELDS, 0.05) for field in fields)
        malformed_lines = [
            line[:9],
            line.replace(",", ";"),
            f"{line}\r",
            "",
            " ",
            "id,name",
        ]
        yield rng.mostly(line, malformed_lines, 0.08) + rng.mostly("\r", [""], 0.3)


def _generate_archive_rows(
    rng: _RandomDataGenerator, tables: dict[str, list[tuple]]
) -> Iterator[tuple]:
    files = [
        (table, tables[table][part::2]) for table in BRONZE_SCHEMAS for part in range(2)
    ]
    files += [("crm_sales_details", []), ("CRM_CUST_INFO", tables["crm_cust_info"][:3])]
    for file_id, (table, rows) in enumerate(files, start=-2):
        for line_no, text in enumerate(_generate_csv_lines(rng, rows), start=1):
            # One file has no header (line 1) and large gaps between its line numbers.
            yield (file_id, line_no * 2000 if file_id == 2 else line_no, table, text)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all source tables with nulls, ties, duplicates, extreme values and orphaned keys."""
    rng = _RandomDataGenerator(seed)
    erp_customer_ids = [*CUSTOMER_IDS[:34], 2, 5, 404]
    products = [_generate_product(rng, version) for version in range(50)]
    products.append((50, "CC-CC-P-50", "Refund", -5, "S", datetime(2022, 1, 1), None))
    tables = {
        "crm_cust_info": [
            _generate_customer(rng, customer)
            for customer in [
                *CUSTOMER_IDS,
                *rng.choices(CUSTOMER_IDS, k=40),
                None,
                None,
            ]
        ],
        "crm_prd_info": products,
        "crm_prd_next": [
            *products[8:],
            *(_generate_product(rng, version) for version in range(5)),
        ],
        "crm_sales_details": [
            *(
                line
                for order in range(300)
                for line in _generate_order_lines(rng, f"SO{order}", CUSTOMER_IDS)
            ),
            *_generate_saturday_sales(),
        ],
        "erp_cust_az12": [
            (
                rng.mostly(rng.choice(["", "NAS"]), ["nas", "NASNAS", " "])
                + f"KD{customer}",
            )
            + (rng.choice(BIRTHDATES), rng.choice(GENDERS))
            for customer in erp_customer_ids
        ]
        + [(None, None, None), ("NAS", BIRTHDATES[0], "F")],
        "erp_loc_a101": [
            (rng.mostly("KD-", ["-K-D-", "KD–", "kd-"]) + str(customer), country)
            for customer, country in zip(erp_customer_ids, rng.choices(COUNTRIES, k=40))
        ]
        + [(None, "DE"), ("-", "US")],
        "erp_px_cat_g1v2": [
            ("AA_AA", "Tents", "Dome", "Yes\r"),
            ("BB_BB", " Stoves", None, " n\no "),
            ("DD_DD", "Packs", "Day ", None),
            ("DD_DD", None, "Night", "\tYes"),
            (None, "Lost", "Lost", " "),
        ],
        "crm_cust_changes": list(_generate_customer_changes(rng)),
        "crm_sales_delta": list(_generate_nightly_extracts(rng)),
    }
    new_products = [
        (60 + n, f"AA-AA-NEW-{n % 2}", "Tarp", 9, "M", None, None) for n in range(3)
    ]
    tables["crm_prd_next"] = [
        row
        for row in tables["crm_prd_next"] + new_products
        if not str(row[1]).endswith("P-7")
    ]
    tables = {table: rng.with_repeats(rows) for table, rows in tables.items()}
    return tables | {"extract_lines": list(_generate_archive_rows(rng, tables))}
