"""Synthetic input tables for seven practices, small enough to calculate every result by hand.

Practices A to F have 2,100 items each, so their list size is 1,000 and rates equal item counts.
Their IMD ranks are 100, 200, 200, 400, 500 and null, which gives quintiles 1, 2, 2, 4, 5 and 3.
"""

import json
from pathlib import Path

from tests.support import make_timestamp, make_sensor_file, write_inputs

ANTIDEPRESSANT = "0403A"
INHALER = "0301A"
OTHER = "9999Z"
JANUARY, FEBRUARY = "202501", "2025-02"

# (name, ICB code, postcode). A and B share a name, B and C an area, and G's postcode has no LSOA.
PRACTICES = {
    "A": ("Oak", "QNC", "qa1 "),
    "B": ("Oak", "QNC", "QA2"),
    "C": ("Elm", "QNC", "QA2"),
    "D": (None, "ZZZ", "QA4"),
    "E": ("ash", "ZZZ", "QA5"),
    "F": ("Yew", None, "QA6"),
    "G": ("Fir", "ZZZ", "QZ9"),
    None: (None, "QNC", "QA1"),
}

ITEMS = {
    (ANTIDEPRESSANT, JANUARY): zip(
        [*"AABCDEFG", None], [25, 25, 40, 30, 20, 10, 7, None, 13]
    ),
    (ANTIDEPRESSANT, FEBRUARY): [("A", 51)],
    (ANTIDEPRESSANT, None): [("E", 10)],
    (INHALER, JANUARY): [("A", 30), ("B", 20)],
    (INHALER, FEBRUARY): [("B", 20), ("C", 10)],
    (OTHER, JANUARY): zip("ABCDEF", [1969, 2020, 2060, 2080, 2080, 2093]),
}

PRESCRIBING = [
    {
        "resource_name": "RX-1",
        "year_month": month,
        "practice_code": code,
        **dict(zip(("practice_name", "icb_code", "postcode"), PRACTICES[code])),
        "bnf_chemical_substance_code": drug,
        "items": items,
    }
    for (drug, month), practice_items in ITEMS.items()
    for code, items in practice_items
]

# A's January count is corrected and its February count is suppressed (-1). B's count drops to zero.
PATIENT_COUNTS = [
    (9, "A", 2025, 1, 111, make_timestamp(1)),
    (1, "A", 2025, 1, 222, make_timestamp(2)),
    (2, "A", 2025, 1, 500, make_timestamp(2)),
    (3, "A", 2025, 2, -1, make_timestamp(3)),
    (4, "B", 2024, 10, 2000, make_timestamp(9)),
    (5, "B", 2025, 2, 0, make_timestamp(1)),
    (6, "C", 2025, 2, 1000, make_timestamp(1)),
    (7, "d", 2025, 1, 1000, make_timestamp(1)),
    (8, "E", 2025, 1, 100, make_timestamp(1)),
    (10, None, 2025, 1, 100, make_timestamp(1)),
]


def write_example_inputs(folder: Path) -> str:
    area_authorities = [("N1", "L1"), ("N2", "L2"), ("N2", "L1"), ("N6", "L2")]
    authorities = [
        {"attributes": {"LSOA21CD": area, "LTLA22CD": code}}
        for area, code in area_authorities
    ]
    boundaries = [
        {"properties": {"LSOA21CD": f"N{n}", "LSOA21NM": f"Ward {n}"}}
        for n in (1, 2, 3)
    ]
    resources = [
        {"name": name, "format": "CSV"} for name in ("RX 1", "RX 2", "RX 2", "RX 3", "")
    ]
    catalogue = {"success": True, "result": {"resources": resources}}
    ranks = [("O1", "L1", 100), ("O2", "L1", 200), ("O4", "L2", 400), ("O5", "L2", 500)]
    ranks += [("O9", "L2", 900), (None, "L2", None)]
    stump = [
        (0, "imd19", 200, 1, 2, None, 5),
        (1, *[None] * 4, 1.0, 3),
        (2, *[None] * 4, 0.0, 2),
    ]
    return write_inputs(
        folder,
        prescribing=PRESCRIBING,
        registered_patients=PATIENT_COUNTS,
        postcode_directory=[
            *((f"QA{n}", f"N{n}") for n in (1, 2, 4, 5, 6)),
            ("QZ9", None),
        ],
        area_crosswalk=[*((f"O{n}", f"N{n}") for n in (1, 2, 4, 5)), ("O9", None)],
        deprivation=[
            (n, area, None, lad, None, rank)
            for n, (area, lad, rank) in enumerate(ranks)
        ],
        sensor_files=[
            (
                "X_2025.csv",
                make_timestamp(1),
                make_sensor_file("Date,NO2,PM25", "1-1-2025,10,5", "1-2-2025,20,"),
            ),
            ("Y_2024.csv", make_timestamp(1), "<!DOCTYPE html>"),
        ],
        air_fallback=[("Stand-in", "NO2", 2025, 2, 33.0)],
        lookup_pages=[
            (1, "authority", make_timestamp(1), json.dumps({"features": authorities}))
        ],
        boundary_pages=[(1, make_timestamp(1), json.dumps({"features": boundaries}))],
        catalogue_responses=[
            (1, make_timestamp(1), json.dumps(catalogue)),
            (2, make_timestamp(2), '{"success": false}'),
        ],
        prescribing_files=[
            (1, "RX 2", make_timestamp(1), b"abc"),
            (2, "RX 2", make_timestamp(1), b"defg"),
        ],
        model_trees=[(7, stump), (2, [(0, *[None] * 4, 2.0, 5)])],
    )
