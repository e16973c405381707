"""Small synthetic input tables with far more data quality issues than real data.

Values are sampled from short lists, so every table has ties, duplicates, conflicts and nulls.
"""

import csv
import io
import json
import random
from decimal import Decimal
from pathlib import Path

from tests.support import make_timestamp, make_sensor_file, write_inputs

_OLD_AREAS = [f"A{number}" for number in range(30)]
_NEW_AREAS = [f"A{number}" for number in range(5, 30)]
_POSTCODES = [f"QA{number} 1AA" for number in range(40)]
_MONTHS = [
    "RX 2025-01",
    "RX 2025/01",
    "RX 2025-02",
    "RX é:03",
    "rx 2025-04",
    "0042",
    "",
]


def write_dirty_inputs(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def sample_or_blank(values: list) -> str | None:
        return (
            rng.choice([None, "", " ", "-"])
            if rng.random() < 0.08
            else rng.choice(values)
        )

    def sample_rank() -> int | None:
        return rng.choice([None, 7, 7, *(rng.randint(1, 32844) for _ in range(9))])

    def make_prescribing_row() -> dict:
        practice = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        postcode = _POSTCODES[practice % 40]
        drug = sample_or_blank(
            ["0403A", "0403B", "0301A", "0201A", "0601A", "0410A", "403"]
        )
        items = rng.choice([None, 0, -3, 1, 5, 10, 20, 40])
        return {
            "year_month": sample_or_blank(
                ["202501", "2025-01", "202502", "2025-03", "202601", "2025-13"]
            ),
            "icb_name": rng.choice([None, "North Staffordshire", "Elsewhere"]),
            "icb_code": rng.choice(
                [None, ["QNC", "QNC", "zqnc", "ZZ", None][practice % 5]]
            ),
            "practice_code": sample_or_blank([f"P{practice}"]),
            "practice_name": sample_or_blank(
                [f"Name {practice % 45}"] * 60 + ['😀, "a"\n', "￿"]
            ),
            "postcode": sample_or_blank(
                [postcode, f"\t{postcode}", f"{postcode.lower()} "]
            ),
            "bnf_chemical_substance_code": drug,
            "items": 900 if practice in (3, 4) and drug == "0403A" else items,
            "nic": rng.choice(
                [None, Decimal("-0.00001"), Decimal("9999999999999.99999")]
            ),
            "actual_cost": rng.choice([None, Decimal("0.1")]),
        }

    def make_prescribing_csv() -> bytes:
        buffer = io.StringIO()
        columns = rng.sample(list(make_prescribing_row()), rng.randint(7, 10))
        rows = [
            [make_prescribing_row()[column] for column in columns]
            for _ in range(rng.randrange(30))
        ]
        csv.writer(buffer).writerows([[column.upper() for column in columns], *rows])
        return buffer.getvalue().encode()[: rng.choice([None, None, -9, -40])]

    def make_page(make_feature) -> str | None:
        body = json.dumps(
            {"features": [make_feature() for _ in range(rng.randrange(12))]}
        )
        return rng.choice(
            [body] * 9 + [body[:-3], body + "<", None, '{"error": {"code": 1}}']
        )

    def make_lookup_feature() -> dict:
        attributes = {
            "FID": rng.choice([1, 2, "3", 4.5]),
            "LSOA11CD": sample_or_blank(_OLD_AREAS),
            "LAD19CD": sample_or_blank(["E06000021", "X"]),
            "IMD19": sample_rank(),
            rng.choice(["LSOA21CD", "lsoa21cd"]): sample_or_blank(_NEW_AREAS),
            "LTLA22CD": sample_or_blank(["E06000021", "X"]),
            "pcds": sample_or_blank([*_POSTCODES, "qb1 1aa "]),
        }
        return {"attributes": attributes}

    def make_boundary_feature() -> dict:
        geometry = rng.choice(
            [None, {"type": "Polygon", "coordinates": [[[0, rng.random()]]]}]
        )
        properties = {
            "LSOA21CD": sample_or_blank(_NEW_AREAS),
            "LSOA21NM": sample_or_blank(['a "b"', "é"]),
        }
        return {"properties": properties, "geometry": geometry}

    def make_sensor_csv() -> str:
        dates = [
            "1/1/2025",
            "15-02-2025 01:00",
            "31-03-2025",
            "1-1-2026",
            "31-02-2025",
            "End",
        ]
        values = ["", "NaN", "-0.005", "10.005", " 12.5 ", '"20"', "33.33"]
        lines = [
            ",".join([rng.choice(dates), *rng.choices(values, k=2)]) for _ in range(12)
        ]
        header = rng.choice(["Date,NO2,PM25", 'Date,pm2.5,"no2, x"', "Date,NO2"])
        return make_sensor_file(header, *lines)

    resources = [{"name": name, "format": "csv"} for name in [*_MONTHS, "rx 2025-05"]]
    catalogue = json.dumps({"success": True, "result": {"resources": resources}})
    layers = ["deprivation", "authority", "crosswalk", "postcode", "Postcode"]
    stump = [
        (0, "imd19", 7.0, 1, 2, None, 4),
        (1, *[None] * 4, 1.0, 3),
        (2, *[None] * 4, 5.0, 1),
    ]
    return write_inputs(
        folder,
        prescribing=[
            {
                **make_prescribing_row(),
                "resource_name": rng.choice(_MONTHS[:3]),
                "published_at": make_timestamp(1),
            }
            for _ in range(3000)
        ],
        prescribing_files=[
            (n, rng.choice(_MONTHS), make_timestamp(1), make_prescribing_csv())
            for n in range(30)
        ],
        catalogue_responses=[
            (1, make_timestamp(1), catalogue),
            (2, make_timestamp(2), catalogue[:-1]),
        ],
        deprivation=[
            (
                n,
                sample_or_blank(_OLD_AREAS),
                None,
                sample_or_blank(["E06000021", "E06000021", "X"]),
                None,
                sample_rank(),
            )
            for n in range(50)
        ],
        area_crosswalk=[
            (sample_or_blank(_OLD_AREAS), sample_or_blank(_NEW_AREAS))
            for _ in range(50)
        ],
        postcode_directory=[
            (sample_or_blank(_POSTCODES), sample_or_blank(_NEW_AREAS))
            for _ in range(90)
        ],
        lookup_pages=[
            (
                n,
                layers[n % 5],
                make_timestamp(1 + n % 2),
                make_page(make_lookup_feature),
            )
            for n in range(30)
        ],
        boundary_pages=[
            (n, make_timestamp(1 + n % 2), make_page(make_boundary_feature))
            for n in range(12)
        ],
        sensor_files=[
            (f"S_{n % 3}_{2022 + n}.csv", make_timestamp(1), make_sensor_csv())
            for n in range(8)
        ],
        air_fallback=[("Stand-in", "NO2", 2025, 1, 20.5)],
        model_trees=[(5, stump), (-1, [(0, *[None] * 4, 0.25, 9)])],
        registered_patients=[
            (
                n,
                sample_or_blank([f"P{rng.randrange(30)}"]),
                rng.choice([2024, 2025, 2025]),
                rng.randint(1, 3),
                rng.choice([None, -1, 0, 800, 1600, 7001]),
                make_timestamp(rng.randint(1, 2)),
            )
            for n in range(200)
        ],
    )
