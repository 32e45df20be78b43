"""A small retail dataset with many data quality issues and a hot key in a third of each table's rows.

All names, addresses and corrupted strings are synthetic. Values have low cardinality
so that ties, duplicates and boundary cases are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from tallyhouse.catalog import TableSpec

FIRST_DAY = datetime(2025, 1, 1)
CUSTOMERS, ORDERS = 40, 600
HOT_CUSTOMER, HOT_ORDER = "C1", "O1"

DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%m-%d-%Y", "%d-%m-%Y", "%m/%d/%Y", "%d/%m/%Y")
INVALID_DATES = (
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-1-5",
    "2025-01-05 10:00",
    "31/31/2025",
)
AMOUNTS = (
    "0.02",
    "10.00",
    "10.00",
    "25.50",
    "40.00",
    "99.99",
    "1200.50",
    "250000.00",
    "0.00",
    "-19.90",
)
PAID_AMOUNTS = (
    "10",
    "10.00",
    "5.5",
    "20",
    " 40.004 ",
    "1,200.5",
    "1200.50",
    "-10",
    "0",
    "$40",
    "",
    None,
)
NAMES = (
    "Ada Moss",
    " ada  moss",
    "Bo\tLind",
    "Zoé Roux",
    "Zoe\u0301 Roux",
    'Kim "K", Jr\\',
    "李明",
    "",
    None,
)
STATUSES = (
    "paid",
    "paid",
    "open",
    ' two\r\nlines, "quoted" \\ ',
    '"',
    "\r",
    "#\0",
    "null",
    "",
    None,
)
COUNTRIES = ("NA", "JP", "jp", " Japan ", "Atlantis", None)
