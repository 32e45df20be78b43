"""Parse source files one at a time with the standard library, as a reference for the Spark readers."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse import catalog
from tests.support.tables import read_extract


def customer_lines(content: str | None) -> list[dict | None]:
    """Parse a customer CSV file into records, with None for each rejected record."""

    def parse_line(line: str) -> dict | None:
        with suppress(csv.Error, ValueError):
            fields = next(csv.reader([line], strict=True))
            return {
                name: value or None
                for name, value in zip(catalog.CUSTOMER_FIELDS, fields, strict=True)
            }

    lines = [
        line
        for line in re.split("\r?\n", (content or "").removeprefix("\ufeff"))
        if line
    ]
    return [parse_line(line) for line in lines[1:]]


def layout(content: str | None) -> str:
    return {"": "EMPTY", "[": "ARRAY"}.get((content or "").strip()[:1], "LINES")


def json_objects(content: str | None) -> list[dict | None]:
    """Parse a JSON file into records, with None for each rejected record. Return [None] for a malformed array."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is Python's own extension of JSON")

    def parse_or_default(text: str, default):
        try:
            return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
        except ValueError:
            return default

    if layout(content) == "ARRAY":
        values = parse_or_default(content, [None])
    else:
        values = [
            parse_or_default(line, None)
            for line in (content or "").split("\n")
            if line.strip()
        ]
    return [value if isinstance(value, dict) else None for value in values]


def parse_order(fields: Mapping) -> dict:
    def to_string(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def keep_if_type(value, *allowed_types):
        return value if type(value) in allowed_types else None

    def parse_item(value):
        if not isinstance(value, dict):
            return None
        price = keep_if_type(value.get("unit_price"), int, Decimal)
        sku = keep_if_type(value.get("sku"), str)
        qty = keep_if_type(value.get("qty"), int)
        return {
            "sku": sku,
            "qty": qty,
            "unit_price": None if price is None else float(price),
        }

    amount = fields.get("amount")
    items = keep_if_type(fields.get("items"), list)
    is_decimal_string = isinstance(amount, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", amount
    )
    amount = amount if is_decimal_string else keep_if_type(amount, int, Decimal)
    return {
        **{
            name: to_string(fields.get(name))
            for name in ("order_id", "customer_id", "order_date", "currency", "status")
        },
        "amount": (
            None
            if amount is None
            else Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        ),
        "items": None if items is None else [parse_item(value) for value in items],
    }


def customer_records(extracts_dir: str) -> list[dict]:
    """Return the accepted customer records, oldest first."""
    return [
        position | fields
        for position, fields in _iter_accepted_records(
            extracts_dir, catalog.CUSTOMER_FILES, customer_lines
        )
    ]


def order_records(extracts_dir: str) -> list[dict]:
    """Return the accepted order records, oldest first."""
    return [
        position | parse_order(fields)
        for position, fields in _iter_accepted_records(
            extracts_dir, catalog.ORDER_FILES, json_objects
        )
    ]


def _iter_accepted_records(
    extracts_dir: str, spec: catalog.TableSpec, parser
) -> Iterator[tuple[dict, dict]]:
    for file in sorted(
        read_extract(extracts_dir, spec), key=lambda file: file["file_no"]
    ):
        for record_no, fields in enumerate(parser(file["content"]), start=1):
            if fields is not None:
                yield {"file_no": file["file_no"], "record_no": record_no}, fields
