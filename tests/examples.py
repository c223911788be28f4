"""Factories for test input rows with sensible defaults. All people, places and numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np

from coverlake.schemas.inputs import PREDICTORS, PROTECTED_ATTRIBUTES, TARGETS


def make_county(county_id: int, fips: str, name: str) -> dict:
    state = {
        "state_id": int(fips[:2]),
        "state_code": "QH",
        "state_fips": fips[:2],
        "state_name": "Testland",
    }
    return {"county_id": county_id, "county_fips": fips, "county_name": name, **state}


# IDs are not in FIPS order, two home-state counties share a name, and the last county is in another state.
COUNTIES = [
    make_county(7, "36001", "Ash County"),
    make_county(3, "36002", "Birch County"),
    make_county(5, "36003", "Ash County"),
    make_county(1, "09001", "Birch County"),
]

# Two plans share a name.
PLANS = [
    {
        "plan_id": 1,
        "plan_name": "Standard",
        "plan_code": "NYGHS",
        "series_name": "NY-GROUP-2022",
    },
    {
        "plan_id": 5,
        "plan_name": "Standard",
        "plan_code": "0005",
        "series_name": "DIRECT",
    },
]


def make_patient(source_id: str | None, **overrides) -> dict:
    person = {
        "last_name": f"Last {source_id}",
        "first_name": "First",
        "dob": date(1980, 1, 1),
        "sex": "F",
    }
    return {
        "source_patient_id": source_id,
        **person,
        "county_fips": "36001",
        "zip5": "10001",
        **overrides,
    }


def make_claim(
    source_id: str | None, patient_id: str | None = "p1", **overrides
) -> dict:
    return {
        "source_claim_id": source_id,
        "source_patient_id": patient_id,
        "service_year": 2025,
        "claim_date": date(2025, 3, 1),
        "status": "PAID",
        "billed_amount": Decimal(100),
        "paid_amount": Decimal(60),
        "received_at": datetime(2025, 3, 5),
        **overrides,
    }


def make_application(application_id: int, **overrides) -> dict:
    person = {
        "first_name": "Ann",
        "last_name": "Example",
        "dob": date(1990, 6, 1),
        "sex": "F",
    }
    form = {
        "submitted_at": datetime(2026, 2, 28, 23, 59),
        "address": "1 Test Way",
        "zip5": "10001",
        "plan_id": 1,
    }
    return {"application_id": application_id, **person, **form, **overrides}


def make_asset(asset_id: int, content: bytes | None, **overrides) -> dict:
    source = {
        "asset_class": "FEED",
        "source_id": 1,
        "source_name": "AQI summary",
        "storage_uri": "lake/a.csv",
    }
    return {
        "asset_id": asset_id,
        **source,
        "ingested_at": datetime(2025, 1, 1),
        "file_bytes": content,
        **overrides,
    }


def make_measurement(tract: str | None, value: object, **overrides) -> dict:
    series = {
        "county_fips": "36001",
        "measure_id": "DIABETES",
        "measure_year": 2023,
        "total_pop": 100,
    }
    return {
        "tract_fips": tract,
        **series,
        "data_value": None if value is None else Decimal(str(value)),
        **overrides,
    }


def make_clustered_feeds(
    num_counties: int = 12, tracts_per_county: int = 8
) -> dict[str, list[dict]]:
    """Generate tract feeds in which county ``36<n>`` belongs to the well-separated risk tier ``n % 4 + 1``."""
    rng = np.random.default_rng(1)
    svi, places = [], []
    for n in range(num_counties):
        fips = f"36{n:03d}"
        for tract in (
            f"{fips}{tract_index:06d}" for tract_index in range(tracts_per_county)
        ):
            features = {
                name: round(5 + 15 * (n % 4) + rng.uniform(0, 4), 1)
                for name in PREDICTORS
            }
            features |= {
                name: round(rng.uniform(0, 90), 1) for name in PROTECTED_ATTRIBUTES
            }
            tract_fields = {
                "tract_fips": tract,
                "county_fips": fips,
                "county_name": f"County {n}",
                "total_pop": 1000,
            }
            svi.append({**tract_fields, "rpl_themes": Decimal("0.5"), **features})
            for offset, target in enumerate(TARGETS):
                value = round(
                    2
                    + offset
                    + 0.2 * features["ep_pov150"]
                    + 0.1 * features["ep_age65"],
                    2,
                )
                places.append(
                    make_measurement(
                        tract, value, county_fips=fips, measure_id=target.upper()
                    )
                )
    return {"svi_tract": svi, "places_tract": places}
