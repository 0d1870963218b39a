"""Test data generators for a small shop. All rows, including the corrupted text, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from lapsewatch.schemas import (
    CAMPAIGN_CONTACTS,
    POLICY_TERMS,
    PROCESSED_LINES,
    RAW_LINES,
    SNAPSHOT,
    WORKBOOKS,
)
from tests.spreadsheets import HEADER_ROW, sale_row, workbook
from tests.support import write_parquet

WHOLESALER_ID = 4_900_000_017
_FIRST_DAY = datetime(2023, 1, 1)
_COUNTRIES = ["Veldoria"] * 6 + [
    "veldoria",
    " Veldoria",
    "Åskelund",
    "Брелавия",
    "",
    None,
]
_MALFORMED_CUSTOMER_IDS = [
    None,
    "",
    " ",
    "guest",
    "7.5",
    "75e-1",
    "1,000",
    "12d",
    "５",
    "9" * 20,
    "0x1F",
]
# 02:30 on this day does not exist in the time zone of the test session.
_DST_TRANSITION = datetime(2023, 3, 12, 2, 30)


def raw_line(**overrides):
    """Build a raw invoice line from valid defaults and any `overrides`."""
    defaults = (
        "1001",
        "A1",
        "Cork ladle",
        2,
        datetime(2024, 1, 1, 12),
        2.5,
        "17",
        "Veldoria",
    )
    return dict(zip(RAW_LINES, (*defaults, date(2024, 2, 3)))) | overrides


def purchase(customer_id, timestamp, invoice_no="1", amount=10.0, dt=date(2024, 2, 3)):
    """Build a processed invoice line. `timestamp` is an ISO 8601 string or None."""
    invoice_date = timestamp and datetime.fromisoformat(timestamp)
    line = raw_line(
        invoice_no=invoice_no,
        quantity=1,
        invoice_date=invoice_date,
        unit_price=amount,
        dt=dt,
    )
    return line | {"customer_id": customer_id, "line_amount": amount}


def day(offset):
    """Return the date `offset` days after the start of the synthetic history."""
    return _FIRST_DAY.date() + timedelta(offset)


def purchase_on_day(customer_id, day_offset, invoice_no="1", amount=10.0):
    return purchase(customer_id, day(day_offset).isoformat(), invoice_no, amount)


def customer(customer_id, recency=10, frequency=1, spend=100.0, churned=0):
    """Build a customer snapshot row."""
    reference_date = date(2022, 11, 1)
    avg_order_value = spend / frequency if frequency else None
    features = (
        reference_date - timedelta(recency),
        frequency,
        spend,
        max(frequency, 1),
        recency,
    )
    return dict(
        zip(
            SNAPSHOT,
            (customer_id, *features, avg_order_value, churned, reference_date, 180, 60),
        )
    )


FIVE_CUSTOMERS = [
    customer(1, recency=150, frequency=1, spend=10.0, churned=1),
    customer(2, recency=60, frequency=2, spend=100.0, churned=1),
    customer(3, recency=60, frequency=2, spend=100.0, churned=0),
    customer(4, recency=7, frequency=6, spend=400.0, churned=1),
    customer(5, recency=0, frequency=9, spend=2000.0, churned=0),
]


def generate_purchases(rng, n_invoices=900):
    """Generate 14 months of invoice lines, including late arrivals, split invoices and duplicates.

    The data is skewed: a third of the invoices belong to the wholesaler.
    """
    lines = []
    for i in range(n_invoices):
        customer_id = WHOLESALER_ID if i % 3 == 0 else rng.randrange(1, 260)
        time_of_day = timedelta(seconds=rng.choice([0, 86_399, rng.randrange(86_400)]))
        invoice_date = _FIRST_DAY + timedelta(rng.randrange(420)) + time_of_day
        invoice_date = _DST_TRANSITION if i % 100 == 1 else invoice_date
        invoice_no = rng.choice([str(i)] * 12 + [None, "", "77", f"c{i}", f" C{i}"])
        for _ in range(rng.randrange(1, 4)):
            delivered_at = invoice_date + timedelta(
                31 + rng.choice([0] * 8 + [40, 130])
            )
            quantity = rng.choice([1, 1, 2, 3, 5000])
            price = rng.choice([0.004, 0.1, 0.2, 9.95])
            line = raw_line(
                invoice_no=invoice_no,
                stock_code=rng.choice(["007", "7", "12E2", "POST", None]),
                description=rng.choice(
                    ["Cork ladle", " tab\tand\nbreak ", "🌿", "", None]
                ),
                quantity=quantity,
                invoice_date=None if rng.random() < 0.02 else invoice_date,
                unit_price=price,
                country=rng.choice(_COUNTRIES),
                dt=min(delivered_at.date().replace(day=3), date(2024, 3, 3)),
            )
            n_copies = rng.choice([1] * 15 + [2, 4])
            lines += [
                line | {"customer_id": customer_id, "line_amount": quantity * price}
            ] * n_copies
    redelivered_lines = [line | {"dt": date(2024, 3, 3)} for line in lines[:40]]
    return lines + redelivered_lines


def inject_faults(rng, line):
    """Convert a processed line to raw form, randomly injecting invalid values."""
    customer_id = line["customer_id"]
    id_variants = [str(customer_id)] * 5 + [
        f"{customer_id}.0",
        f" {customer_id} ",
        f"00{customer_id}",
        f"{customer_id}0e-1",
    ]
    invalid_values = {
        "invoice_no": [f"C{line['invoice_no']}"],
        "quantity": [None, 0, -3],
        "unit_price": [None, 0.0, -1.5, math.nan],
        "customer_id": _MALFORMED_CUSTOMER_IDS,
    }
    faults = {
        name: rng.choice(values)
        for name, values in invalid_values.items()
        if rng.random() < 0.08
    }
    return line | {"customer_id": rng.choice(id_variants)} | faults


def customers(rng, n_customers=400):
    """Generate snapshot rows in which over a third of the customers have identical features."""
    rows = [customer(WHOLESALER_ID, recency=0, frequency=900, spend=3e7)]
    for customer_id in range(1, n_customers):
        recency = rng.choice([0, 7, 8, 14, 30, 121, 180, rng.randrange(90)])
        frequency = rng.choice([0, 1, 1, 1, 2, 2, 3, 5, 6, rng.randrange(1, 40)])
        spend = round(rng.lognormvariate(4.6, 1.2), rng.choice([0, 2])) + 0.5
        if customer_id % 20 < 7:
            recency, frequency, spend = 30, 1, 20.0
        churn_probability = 1 / (1 + math.exp(0.3 * frequency - recency / 50))
        rows.append(
            customer(
                customer_id,
                recency,
                frequency,
                spend,
                int(rng.random() < churn_probability),
            )
        )
    rng.shuffle(rows)
    return rows


def policy_terms():
    complete_policies = {
        "call": (4, 0.2),
        "Call": (4, 0.2),
        "it's free": (0, 0),
        "visit": (90, 0.5),
    }
    rows = [
        (name, segment, *terms)
        for name, terms in complete_policies.items()
        for segment in ("low", "mid", "high")
    ]
    rows += [
        ("call", "trade", 1.0, 0.9),
        ("draft", "low", 0.5, 0.1),
        ("draft", "High", 0.1, 0.9),
    ]
    return rows


def campaign_contacts(rng, n_contacts=1500):
    """Generate campaign contacts, including reminders and duplicates.

    Campaign waves fall before, during and at the end of the `generate_purchases` date range.
    """
    wave_dates = [
        date(2022, 12, 1),
        date(2023, 3, 1),
        date(2023, 3, 5),
        date(2023, 9, 1),
    ]
    rows = [
        (
            rng.choice([WHOLESALER_ID, *range(1, 420)]),
            rng.choice(["call", "call", "Call", "visit", "draft", "unknown"]),
            rng.choice([*wave_dates * 4, date(2024, 2, 1), None]),
            rng.choice([True, True, False, False, False, False, None]),
        )
        for _ in range(n_contacts)
    ]
    return rows + rows[:30]


def write_synthetic_dataset(data_dir, seed=7):
    rng = random.Random(seed)
    content = workbook([HEADER_ROW, sale_row(), sale_row("C9")])
    ingest_date = date(2024, 1, 3)
    uploads = [
        (f"raw/invoices/dt={ingest_date}/{name}.xlsx", ingest_date, content)
        for name in "ab"
    ]
    tables = {
        "raw_lines": (
            [inject_faults(rng, line) for line in generate_purchases(rng)],
            RAW_LINES,
        ),
        "processed_lines": (generate_purchases(rng), PROCESSED_LINES),
        "customer_features": (customers(rng), SNAPSHOT),
        "policy_terms": (policy_terms(), POLICY_TERMS),
        "workbooks": (uploads, WORKBOOKS),
        "campaign_contacts": (campaign_contacts(rng), CAMPAIGN_CONTACTS),
    }
    for name, (rows, columns) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, columns)
    return str(data_dir)
