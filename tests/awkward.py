"""Generate small random tables covering the edge cases that the input contracts allow.

All data is synthetic: nulls, duplicates, skewed unit and zone keys, ties, zero and negative
counts, infinities, strings that need CSV escaping, and points at a pole and on the antimeridian.
"""

import math
import random
from datetime import datetime, timedelta

from zoneweave.domain import BAND_LABELS

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "a1a1a",
    " A1A1A ",
    'Q"Q,\nQ',
    "back\\slash",
    "Ａ",
    "\U0001f3e0",
    "é",
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
_EDGE_CASE_AGES = [
    "90+",
    "Total",
    "17",
    " 42 ",
    "7.0",
    "+7",
    "17.5",
    "-1",
    "NaN",
    "85f",
    "",
    "7\n",
    None,
]
_EDGE_CASE_COORDINATES = [(0.0, 0.0), (None, 1.0), (math.nan, 1.0), (91.0, 0.0)]
_REGIONS = [
    ("7101", "Brindlemere", "Brindlemere Health Office"),
    ("7102", "Quorrow", 'Quorrow, "Upper" and Lower'),
    ("7401", "Île", "Bureau de l'Île"),
    ("7806", "Empty", "Region without units"),
]
_CENTRES = [(45.0, -80.0), (45.0, 180.0), (89.999, 10.0), (0.0, 0.001)]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Return rows keyed by table name for every input except the delivered files."""
    rng = random.Random(seed)
    units = [
        f"{prefix}{n:08d}" for prefix in (7101, 7102, 7401, 7999) for n in range(1, 13)
    ]
    units += [
        "",
        "71",
        " 710100000001",
        "710100000001.0",
        "7.10100000002E11",
        "7101,\n\U0001f3e0",
    ]
    zones = ["A1A1A", *(f"Z{n:04d}" for n in range(14)), *_EDGE_CASE_STRINGS]

    def maybe_replace(value, *replacements, rate=0.15):
        return rng.choice(replacements) if rng.random() < rate else value

    def random_unit():
        return maybe_replace(
            maybe_replace(rng.choice(units), units[0], rate=0.3), None, rate=0.08
        )

    def random_zone(unit_id):
        default_zone = (
            zones[units.index(unit_id) % len(zones)]
            if unit_id in units
            else rng.choice(zones)
        )
        return maybe_replace(
            default_zone, None, zones[0], rng.choice(zones[:12]), rate=0.2
        )

    def random_count():
        return maybe_replace(5 * rng.randrange(1, 9), None, 0, 0, -3)

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6)

    def random_point():
        latitude, longitude = rng.choice(_CENTRES)
        latitude = min(90.0, latitude + rng.randrange(-8, 9) / 1000)
        longitude = (longitude + rng.randrange(-8, 9) / 1000 + 180) % 360 - 180
        return maybe_replace((latitude, longitude), *_EDGE_CASE_COORDINATES)

    def make_postal_row(index):
        da_id = random_unit()
        municipality = maybe_replace(f"M{rng.randrange(4)}", None, "")
        return (
            f"P{index}",
            random_zone(da_id),
            da_id,
            municipality,
            rng.choice(_EDGE_CASE_STRINGS),
            *random_point(),
        )

    def make_change_row(change_id):
        da_id = maybe_replace(random_unit(), "710100000099")
        effective_at = datetime(2023, 5, 30) + timedelta(
            days=rng.choice([0, 1, 2, 32, 33])
        )
        delay = timedelta(
            hours=rng.choice([1, 168, 4000]), microseconds=rng.randrange(2)
        )
        postal_code = maybe_replace(
            f"P{rng.randrange(330)}", None, "P0", "P0", rate=0.3
        )
        change_type = maybe_replace(rng.choice(["add", "move", "retire"]), None, "MOVE")
        return (
            change_id,
            postal_code,
            change_type,
            random_zone(da_id),
            da_id,
            effective_at,
            effective_at + delay,
            "a\nb",
        )

    def make_index_row():
        quintiles = [maybe_replace(rng.randint(1, 5), None, 9, 0) for _ in range(4)]
        scores = [
            maybe_replace(rng.randrange(-8, 9) / 4, *_EDGE_CASE_NUMBERS)
            for _ in range(4)
        ]
        return (random_unit(), *quintiles, *scores)

    def random_age():
        return maybe_replace(rng.choice(BAND_LABELS), *_EDGE_CASE_AGES, rate=0.3)

    def random_sex():
        return maybe_replace(rng.choice("MF"), "W", "T", "m", None)

    def make_projection_row():
        region = maybe_replace(
            rng.choice(_REGIONS)[2], None, "Elsewhere", f" {_REGIONS[0][2]}"
        )
        year = maybe_replace(rng.choice([2023, 2030, 2051]), None, rate=0.03)
        return (
            year,
            region,
            random_age(),
            random_sex(),
            maybe_replace(rng.randrange(500), None, 0, -900),
        )

    census_values = {
        (
            random_unit() or "M1",
            maybe_replace("CA21", "CA16", rate=0.25),
            maybe_replace("DA", "CSD", rate=0.05),
            f"v_{rng.choice([1, 2, 3, 4, 5, 6, 22, 24, 26, 26, 27, 31, 37, 37, 42, 77])}",
            datetime(2022, 3, rng.randint(12, 14), 2, 30),
        ): maybe_replace(float(rng.randrange(1, 60)), *_EDGE_CASE_NUMBERS, -7.25)
        for _ in range(2500)
    }
    return {
        "postal_codes": [make_postal_row(index) for index in range(300)],
        "postal_changes": add_duplicates(
            [make_change_row(change_id) for change_id in range(400)]
        ),
        "area_index": add_duplicates([make_index_row() for _ in range(90)]),
        "area_population": add_duplicates(
            [(random_unit(), random_count()) for _ in range(100)]
        ),
        "area_baseline": add_duplicates(
            [
                (random_unit(), random_age(), random_sex(), random_count())
                for _ in range(900)
            ]
        ),
        "census_values": add_duplicates(
            [(*key[:4], value, key[4]) for key, value in census_values.items()]
        ),
        "catchment_zones": add_duplicates(
            [(rng.choice(["study", "north", ""]), rng.choice(zones)) for _ in range(22)]
            + [("study", "NOWHERE"), ("unmapped", "NOWHERE")]
        ),
        "region_projections": add_duplicates(
            [make_projection_row() for _ in range(400)]
        ),
        "control_totals": [
            (region, band, sex_code, maybe_replace(rng.randrange(500, 900), 0))
            for _, region, _ in _REGIONS
            for band in BAND_LABELS
            for sex_code in "MF"
            if rng.random() < 0.9
        ],
        "region_prefixes": _REGIONS,
        "census_catalog": [
            ("v_1", "All residents", "count"),
            ("v_2", 'Male, "all"\r\nages.', "count", "v_1", "M"),
            ("v_3", None, "count", "v_1", "F"),
            ("v_4", "Aged 0 to 14", "count", "v_2", "M", 0, 14),
            ("v_5", "Aged 0 to 14", "count", "v_3", "F", 0, 14),
            ("v_6", "Aged `15` to 17", "count", "v_2", "M", 15, 17),
            ("v_22", "", "count", "v_2", "M", 85, None),
            ("v_24", "Aged 65 and over", "count", "v_24", "M", 65, None),
            ("v_26", "Homes ", "count"),
            ("v_27", "Rented homes", "statistic", "v_26"),
            ("v_31", "Low income", "count", "v_77"),
            ("v_37", "Income ($)", "statistic"),
            ("v_41", "Aboard boats", "count", "v_1"),
            ("v_42", "Unclassified", "other", "v_1"),
        ],
        "zone_borders": [
            (
                border_id,
                random_zone(random_unit()),
                random_zone(random_unit()),
                maybe_replace(1500, 0, -1, None),
            )
            for border_id in range(80)
        ],
    }
