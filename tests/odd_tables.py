"""Input tables with edge-case rows. All malformed lines, strings and numbers are synthetic test data."""

import math
from datetime import date

from tests.support import (
    TABLE_SCHEMAS,
    add_parquet_file,
    at,
    listing,
    message,
    raw,
    read_records,
    request,
    update,
)

_EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t ",
    "nan",
    " NAN nan ",
    "NA",
    "null",
    "\\N",
    "#1 car",
    'say "hi", \\"twice\\"',
    '"',
    "back\\",
    "two\nlines\r\nand\ra return\n",
    "\u0085arvel-doss　ZR-q  4x4 ",
    "zero​width \u001fseparator",
    "﻿marked",
    "ÉLAN o'neil éte",
    "ЗАРЯ седан",
    "星河 7号x",
    "\U0001f697 car",
    "～ wave",
    "long " + "advert, " * 3000,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-02-29",
    "1582-10-10",
    "0000-01-01",
    "9999-12-31",
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05 10:00:00",
    "２０２３-01-05",
]
_EDGE_CASE_CARS = [
    *({"name": text} for text in [None, *_EDGE_CASE_TEXTS]),
    *(
        {"fuel": text, "owner": text}
        for text in [None, " cng\t", "first  owner", *_EDGE_CASE_TEXTS[:6]]
    ),
    *({"year": year} for year in (None, -1, 1989, 1990, 2025, 2026, 2**40)),
    *(
        {"km_driven": km}
        for km in (None, math.nan, -0.0, 0.0, -0.5, 1e6, 1e6 + 0.5, math.inf)
    ),
    *(
        {"selling_price": price}
        for price in (None, math.nan, 0.0, -1.0, 1e-9, 1e15, -math.inf)
    ),
]
_EDGE_CASE_RAW_LISTINGS = [
    *_EDGE_CASE_CARS,
    {"selling_price": math.inf},
    *({"listing_date": text} for text in _EDGE_CASE_DATES),
]

_EDGE_CASE_STORED_LISTINGS = [
    *({"name": text, "model": text} for text in _EDGE_CASE_TEXTS),
    *({"brand": text} for text in _EDGE_CASE_TEXTS),
    *({"fuel": text} for text in ("", "petrol", "\U0001f697", "～")),
    *(
        {"km_driven": km}
        for km in (-5.0, -1.0, -0.5, 0.0, 24999.9, 25000.0, 75000.0, 150000.0)
    ),
    *(
        {"selling_price": price}
        for price in (-2.5, -1.0, 0.0, 0.1 + 0.2, 1e-7, 250000.0)
    ),
    *({"year": year} for year in (0, 2024, 2025, 2040)),
    *({"listing_date": day} for day in (None, date(1969, 12, 31), date(2026, 2, 28))),
    {"name": None},
]

_EDGE_CASE_FILES = [
    [""],
    ["name,year"],
    ["", "Velmora Tavik,2018", ""],
    ['name,"year', "Velmora Tavik,2018"],
    ["﻿", "x"],
    [",,", "a,b,c", "a,b,c,d"],
    [
        '﻿"Name", YEAR ,Selling-Price,name,"km,driven",',
        'first,2018.0,1e3,second," 12 ",',
        ",,,,,",
        " ",
        '""',
    ],
    [
        "name,year,selling_price",
        *(
            '"a ""b"", c",+2018,.5',
            '"NA","nan",Infinity',
            " NA,2018.5,1d",
            "x,2.018e3,0x10",
            "x,1e30,5.",
        ),
        *(
            'a"b,2018,1',
            '"a"b,2018,1',
            '"a, 2018',
            ' "a",2018',
            "a,2018,1,",
            'back\\,2018,"7,450"',
            "x,２０１８,-",
        ),
    ],
]

# ID offsets well outside the range used by the sample tables.
_LOW, _HIGH = -(10**6), 2**60

EDGE_CASE_ROWS = {
    "raw_listings": [
        raw(base_id + i, **changes)
        for base_id in (_LOW, _HIGH)
        for i, changes in enumerate(_EDGE_CASE_RAW_LISTINGS)
    ],
    "listing_file_lines": [
        {"file_id": _LOW + file_index, "line_no": 7 * line_index - 10, "line": line}
        for file_index, lines in enumerate(_EDGE_CASE_FILES)
        for line_index, line in enumerate(lines)
    ],
    "incoming_listings": [
        message(base_id + i, received_at=at(i % 3 - 0.1), **changes)
        for base_id in (_HIGH, _LOW, _HIGH)
        for i, changes in enumerate(_EDGE_CASE_RAW_LISTINGS)
    ],
    "stored_listings": [
        listing(_LOW + i, **changes)
        for i, changes in enumerate(_EDGE_CASE_STORED_LISTINGS)
    ],
    "listing_updates": [
        *(
            update(_HIGH + i, _LOW + i, **changes)
            for i, changes in [*enumerate(_EDGE_CASE_CARS)] * 2
        ),
        *(update(_LOW + i, _HIGH, changed_at=None, year=2000 + i) for i in range(3)),
        *(
            update(_LOW + 10 + i, None, brand=text)
            for i, text in enumerate(_EDGE_CASE_TEXTS)
        ),
        update(_LOW + 50, _HIGH + 1, changed_at=at(-0.1), name=None, listing_date=None),
        update(_LOW + 51, _HIGH + 1, changed_at=None),
        update(_LOW + 52, _HIGH + 2, brand="Newcomer"),
    ],
    "price_requests": [
        request(_LOW + i, requested_at=at(i / 2), **changes)
        for i, changes in enumerate(
            [
                *(
                    {"year": year}
                    for year in (None, -(2**63), 1989, 1990, 2024, 2030, 2031)
                ),
                *({"km_driven": km} for km in (None, -1, 0, 2**40)),
                *(
                    {"brand": text, "model": text, "fuel": text}
                    for text in [None, " VELMORA ", *_EDGE_CASE_TEXTS]
                ),
            ]
        )
    ],
}


def write_edge_case_tables(source_dir, target_dir):
    for table in TABLE_SCHEMAS:
        records = read_records(source_dir, table) + EDGE_CASE_ROWS.get(table, [])
        for part in range(3):
            add_parquet_file(target_dir, table, records[part::3])
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    for table in TABLE_SCHEMAS:
        add_parquet_file(
            target_dir,
            table,
            read_records(source_dir, table) if table == "saved_model_terms" else [],
        )
    return str(target_dir)
