"""Generate a small dataset with repeat customers, overlapping subscriptions and duplicate people.

All data is synthetic. Every field type includes some missing or unparseable values.
"""

import random
from datetime import date, timedelta

from tests.tables import change, create_data_folder, make_deletion, make_record

FIRST_DAY = date(2023, 3, 1)
LANDED_AT = "2025-06-01T02:00:00+05:30"
STAGES = ["Closed Won"] * 5 + ["Closed Lost", "Trial", "Need Analysis", None]


def _generate_date(rng, base_date=FIRST_DAY, day_offsets=range(0, 900, 15)):
    return base_date + timedelta(rng.choice(day_offsets))


def _generate_date_string(rng, day):
    return rng.choice([day.isoformat()] * 15 + [None, "soon"])


def _generate_deal(rng):
    start = _generate_date(rng)
    return {
        "Stage": rng.choice(STAGES),
        "Pipeline": rng.choice(["Platform", "Platform", "", None]),
        "Account_Name": {"id": rng.choice(["big"] * 6 + [None, *"abcdefghijkl"])},
        "Amount": rng.choice([None, 0, -50, 0.01, 365, 365, 1000.5, 730_000]),
        "Exchange_Rate": rng.choice([1] * 6 + [0.5, 0]),
        "Closing_Date": _generate_date_string(rng, start),
        "Subscription_Start_Date": _generate_date_string(rng, start),
        "Subscription_End_Date": _generate_date_string(
            rng, _generate_date(rng, start, [-1, 0, 29, 30, 89, 364, 364])
        ),
        "Trial_Status": rng.choice(["Ended", None]),
        "Sales_Cycle_Duration": rng.choice([None, 0, 12, 45.5]),
    }


def _generate_person(rng):
    company = rng.choice([None, " ", *(f"Firm {n}" for n in range(25))])
    return {
        "Full_Name": rng.choice(["Ana Rao", " ana rao", "Bo Das", "Cy Nair", "", None]),
        "Email": rng.choice(
            [None, "", "A@x.example", *(f"{c}@x.example" for c in "abcdefghijk")]
        ),
        "Company": company,
        "Account_Name": {"name": company},
        "Converted__s": rng.random() < 0.15,
        "Converted_Contact": {"id": rng.choice([None, "gone", *map(str, range(20))])},
        "Created_Time": _generate_date_string(rng, _generate_date(rng)),
    }


def _generate_cost(rng):
    amounts = [None, "n/a", 0, 100, 100, 250.75]
    return {
        "Type": rng.choice(["Webinar", "Print Ad", None]),
        **{
            name: _generate_date_string(rng, _generate_date(rng))
            for name in ("Start_Date", "Spent_On")
        },
        **{
            name: rng.choice(amounts)
            for name in ("Budgeted_Cost", "Actual_Cost", "Spend")
        },
    }


def write(folder, seed):
    """Generate the business dataset and write it to a data folder."""
    rng = random.Random(seed)
    module_specs = [
        ("Deals", _generate_deal, 200),
        ("Leads", _generate_person, 90),
        ("Contacts", _generate_person, 20),
        ("Campaigns", _generate_cost, 40),
        ("Marketing_Expense", _generate_cost, 30),
    ]
    records = [
        make_record(
            module, str(n), is_deleted=int(rng.random() < 0.05), **generate_fields(rng)
        )
        for module, generate_fields, count in module_specs
        for n in range(count)
    ]
    records += [
        make_record(module, "a/cut off", '{"Stage": "Clo')
        for module, _, _ in module_specs
    ]
    deal_states = [_generate_deal(rng) for _ in range(2)]
    return create_data_folder(
        folder,
        crm_records=[row | {"extracted_at": LANDED_AT} for row in records],
        change_feed=[
            change(
                "Deals",
                rng.choice("1234x"),
                rng.randint(1, 9),
                pos=pos,
                **rng.choice(deal_states),
            )
            for pos in range(40)
        ],
        deleted_feed=[
            make_deletion("Deals", rng.choice("1234y"), rng.randint(1, 9))
            for _ in range(10)
        ],
    )
