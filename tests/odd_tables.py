"""Edge-case test data for a small retail chain. All of it is synthetic, including the malformed CSV text."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources import schemas

TABLE_SCHEMAS = {
    "dept_week_sales": schemas.SALES,
    "store_week_features": schemas.FEATURES,
    "stores": schemas.STORES,
    "scoring_weeks": schemas.SCORING,
    "sales_feed": schemas.FEED,
    "csv_uploads": schemas.UPLOADS,
}
NUM_WEEKS = 64
UNKNOWN_STORE_ID = 77

STORES = [
    (1, "A", None),
    (2, "A", 99_999),
    (3, "A", 100_000),
    (4, "A", 180_000),
    (5, "A", 180_001),
    (6, "A", 150_000),
    (7, "A", 150_000),
    (8, "A", 0),
    (9, "a", 50_000),
    (10, "B ", 60_000),
    (11, "", 70_000),
    (12, None, 200_000),
    (13, ' x,"y"\nz', 120_000),
    (14, "NA", 90_000),
    (15, "\U0001f3ec", 90_000),
    (16, "Ａ", 90_000),
    (-3, "A", 40_000),
    (2**40, "B ", 220_000),
    (99, "C", 30_000),
]


def friday(week: int) -> date:
    return date(2020, 11, 6) + timedelta(weeks=week)


def is_holiday(week: int) -> bool:
    return week % 9 == 3


def utc_timestamp(day: date, seconds: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def write_rows(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all six tables as Parquet. Tables with no rows supplied are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path) -> None:
    write_tables(
        folder,
        dept_week_sales=sales_rows(),
        store_week_features=feature_rows(),
        stores=STORES,
        scoring_weeks=scoring_rows(),
        sales_feed=feed_rows(),
        csv_uploads=upload_rows(),
    )


def sales_rows() -> list[tuple]:
    rng = random.Random(1)

    def build_random_series(store: int, dept: int) -> list[tuple]:
        baseline = 500 * (dept % 7 + 1) * rng.uniform(0.8, 1.2)
        rows = []
        for week in range(NUM_WEEKS):
            amount = round(
                baseline * rng.uniform(0.7, 1.3) * (1.4 if is_holiday(week) else 1), 2
            )
            variants = [amount, None, 0.0, -round(amount / 9, 2), round(amount * 6, 2)]
            amount = rng.choices(variants, [93, 2, 1, 2, 2])[0]
            holiday_flag = rng.choices(
                [is_holiday(week), None, not is_holiday(week)], [96, 2, 2]
            )[0]
            rows += [(store, dept, friday(week), amount, holiday_flag)] * rng.choices(
                [1, 0, 2], [92, 5, 3]
            )[0]
        return rows

    def build_constant_series(
        store: int, dept: int, amount: float | None
    ) -> list[tuple]:
        return [
            (store, dept, friday(week), amount, is_holiday(week))
            for week in range(NUM_WEEKS)
        ]

    # Store 1 is a skewed key. Stores 6 and 7 have identical data, so they tie on every metric.
    rows = [row for dept in range(1001, 1021) for row in build_random_series(1, dept)]
    for store in (2, 3, 4, 5, 6, 8, 11, 12, 13, -3, 2**40, UNKNOWN_STORE_ID):
        rows += [row for dept in (1, 2, 3) for row in build_random_series(store, dept)]
    rows += [(7, *row[1:]) for row in rows if row[0] == 6]
    rows += (
        build_constant_series(2, 4, 1234.56)
        + build_constant_series(9, 1, 0.0)
        + build_constant_series(10, 1, None)
        + build_constant_series(10, 2, None)
    )
    rows += build_constant_series(3, 5, -12.5)
    rows += [
        (14, 1, friday(0), 10.1, False),
        (14, 2, friday(0), 20.2, False),
        (14, 3, friday(0), -30.3, False),
    ]
    rows += [
        (15, 6, friday(1), 1.0, False),
        (15, 6, friday(1), 1.01, False),
        (15, 7, friday(1), 2.005, None),
    ]
    rows += [
        (4, 1, date(2022, 1, 1), 700.07, False),
        (4, 1, date(2021, 1, 3), 5.0, True),
    ]
    rows += [(16, 8, friday(5), 0.1, False)] * 300
    rng.shuffle(rows)
    return rows


def feature_rows() -> list[tuple]:
    rng = random.Random(2)
    boundary_values = [
        [2.99, 3.0, 3.7, 3.71, None],
        [150.0, 220.0, 220.1, None],
        [6.0, 9.0, 9.1, None],
    ]
    rows = []
    for store in (1, 2, 3, 4, 5, 6, 8, 9, 10, 12, 13, 14, 16, -3, 99, UNKNOWN_STORE_ID):
        for week in range(NUM_WEEKS + 6):
            promo_markdowns = [
                rng.choice([None, round(rng.uniform(0, 900), 2)]) for _ in range(5)
            ]
            markdowns = rng.choices(
                [
                    promo_markdowns,
                    [None] * 5,
                    [0.1, 0.2, -0.3, None, 0.0],
                    [-5.0, 1.0, None, None, None],
                ],
                [45, 45, 5, 5],
            )[0]
            temperature = rng.choices(
                [round(rng.uniform(-5, 95), 2), None, 0.0], [90, 7, 3]
            )[0]
            fuel_price, cpi, unemployment = (
                (2.5, 140.0, 5.0) if store == 1 else map(rng.choice, boundary_values)
            )
            row = (
                store,
                friday(week),
                temperature,
                fuel_price,
                *markdowns,
                cpi,
                unemployment,
                is_holiday(week),
            )
            rows += [row] * rng.choices([1, 0, 3], [90, 6, 4])[0]
    rows += [(7, *row[1:]) for row in rows if row[0] == 6]
    rng.shuffle(rows)
    return rows


def scoring_rows() -> list[tuple]:
    keys = product((2, 3, 12), (1, 2, 3), (2, 9))
    rows_with_history = [
        (store, dept, friday(NUM_WEEKS + week), False) for store, dept, week in keys
    ]
    return [
        *rows_with_history,
        *rows_with_history[:3],
        (500, 1, friday(NUM_WEEKS), None),
        (2, 500, friday(NUM_WEEKS), True),
    ]


def feed_rows() -> list[tuple]:
    rng = random.Random(3)
    reports = []
    known_keys = [
        (1, 1001),
        (1, 1002),
        (2, 1),
        (2, 4),
        (3, 2),
        (4, 3),
        (10, 1),
        (12, 1),
    ]
    for store, dept in [*known_keys, (UNKNOWN_STORE_ID, 2), (500, 9)]:
        for week in range(NUM_WEEKS - 4, NUM_WEEKS + 3):
            for _ in range(rng.choices([1, 2, 3], [5, 3, 2])[0]):
                amount = rng.choices(
                    [round(rng.uniform(500, 2500), 2), None, -40.0, 90_000.0],
                    [70, 12, 9, 9],
                )[0]
                # A report counts as late from midnight UTC at the end of the seventh day.
                sent_at = utc_timestamp(
                    friday(week),
                    rng.choice(
                        [90_000, 90_000, 8 * 86_400 - 1, 8 * 86_400, 30 * 86_400]
                    ),
                )
                holiday_flag = rng.choice([is_holiday(week)] * 9 + [None])
                reports.append(
                    (store, dept, friday(week), amount, holiday_flag, sent_at)
                )
    reports.append((16, 8, friday(5), 7.0, False, utc_timestamp(friday(NUM_WEEKS))))
    reports.append((16, 8, friday(5), None, False, utc_timestamp(friday(NUM_WEEKS), 1)))
    rng.shuffle(reports)
    rows = [(report_id, *report) for report_id, report in enumerate(reports)]
    rows += rng.sample(rows, 20) + rows[:1] * 60
    rng.shuffle(rows)
    return rows


def upload_rows() -> list[tuple]:
    sales_header = "Store,Dept,Date,Weekly_Sales,IsHoliday"
    keys = product((501, 502), (1, 2), range(3))
    valid_sales = [
        f"{store},{dept},{friday(week)},{100 * dept + week}.25,FALSE"
        for store, dept, week in keys
    ]
    edge_case_sales = [
        "503,NA,,5,tRuE",
        "NA,1,2021-01-01,-0.5,NA",
        ",,,,",
        "-0007,9223372036854775807,2024-02-29,000.10,false",
        "",
        " ",
        sales_header,
        "501,1,2021-01-01",
        "501,1,2021-01-01,1.0,FALSE,",
        "9223372036854775808,1,2021-01-01,1.0,FALSE",
        "+1,1,2021-01-01,1.0,FALSE",
        "1.0,1,2021-01-01,1.0,FALSE",
        " 1,1,2021-01-01,1.0,FALSE",
        "١,1,2021-01-01,1.0,FALSE",
        "1,1,2021-02-29,1.0,FALSE",
        "1,1,2021-1-1,1.0,FALSE",
        "1,1,0000-01-01,1.0,FALSE",
        "1,1,2021-01-01,1e5,FALSE",
        "1,1,2021-01-01,NaN,FALSE",
        "1,1,2021-01-01,.5,FALSE",
        "1,1,2021-01-01,5.,FALSE",
        "1,1,2021-01-01,na,FALSE",
        '1,1,2021-01-01,"1,5",FALSE',
        "1,1,2021-01-01,1.0,yes",
        "1,1,2021-01-01,1.0,falſe",
        "1,1,2021-01-01,1.0,FALSE ",
        f"1,1,2021-01-01,{'9' * 400},FALSE",
        "1," * 30_000,
    ]
    features_header = "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday"
    feature_lines = [
        features_header,
        f"501,{friday(0)},40.5,3,10,NA,-2.5,0,,150,NA,FALSE",
        f"501,{friday(1)},40.5,3,NA,NA,NA,NA,NA,150,NA,FALSE",
        f"501,{friday(1)},40.5,3,0,NA,NA,NA,NA,150,NA,FALSE",
        f"502,{friday(0)},-3,3.1,1,2,3,4,5,151,NA,TRUE",
        f"502,{friday(2)},warm,3.1,1,2,3,4,5,151,NA,FALSE",
    ]
    stores_csv = "Store,Type,Size\r501,A,120000\r502,B ,NA\r502,Z,80000\rNA,C,1\r504,C,2147483648\r"
    files = [
        ("train.csv", "\n".join([sales_header, *valid_sales]) + "\n"),
        ("train.csv", "\r\n".join([sales_header, *edge_case_sales])),
        ("train.csv", "\r".join([sales_header, *valid_sales[:4]])),
        ("train.csv", "\n" + valid_sales[0]),
        ("train.csv", f"{sales_header}\n﻿{valid_sales[0]}"),
        ("train.csv", sales_header),
        ("train.csv", ""),
        ("train.csv", None),
        ("Train.csv", "\n".join([sales_header, *valid_sales])),
        ("notes.txt", "not,a\ntable"),
        ("features.csv", "\n".join(feature_lines)),
        ("features.csv", "\r\n".join(feature_lines) + "\r\n\r\n"),
        ("stores.csv", stores_csv),
        ("stores.csv", stores_csv),
        ("test.csv", "Store,,Store\n1,1234567890123456789,x\n2,3,\n"),
    ]
    return [
        (upload_id, name, utc_timestamp(friday(upload_id)), text)
        for upload_id, (name, text) in enumerate(files, start=1)
    ]
