"""Generate small random tables dominated by edge cases.

All data is synthetic, including the truncated and corrupted strings.
"""

import json
import random
from datetime import date

from dealmart.config import MODULES, STAGE_ORDER
from tests.tables import create_data_folder, make_deletion, make_sync_run

IDS = ["1", "2", "3", "4", "5", "6", "7", "10", "01", "1 ", "", "é", "é"]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a",
    "A",
    " a",
    'say "hi", bye',
    "x\r\ny",
    "b\\",
    "ü🚀",
    101,
    True,
]
STAGES = [*STAGE_ORDER, *["Closed Won"] * 8, "Demo", "closed won", "", None]
NUMBERS = [None, 0, 1, -3, 50.5, 99_999.99, 100_000, 1e6, 12_345_678.9]
NUMBERS += ["7", "2.50", "n/a", "", " 1"]
TIMES = [
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-4-1",
    "1999-07-01",
    "2023-12-31 23:59:59",
    "2024-04-01",
    "2025-03-31T21:00:00-05:00",
    "2025-04-01T02:00:00+05:30",
    "2025-03-31T20:30:00.750Z",
    "2025-04-01",
    "2026-03-31",
]
FIELDS = {
    "text": (
        "Deal_Name Lost_Reason Lead_Source Lead_Status Industry Billing_Country Email Subject "
        "Event_Title Name Opportunity_Type full_name status"
    ).split(),
    "number": ["Amount", "Probability", "Stage_Duration_Calendar_Days", "Actual_Cost"],
    "date": ["Closing_Date", "Due_Date", "Start_Date"],
    "time": (
        "Modified_Time Change_Log_Time__s Created_Time Converted_Date_Time Call_Start_Time "
        "Last_Activity_Time"
    ).split(),
    "lookup": (
        "Owner Account_Name Potential_Name Converted_Deal Converted_Account Converted_Contact role"
    ).split(),
}
SAMPLE_MODULES = [*MODULES[:-2], *["Deals"] * 6, "deals", "Deals_Archive"]
RUN_IDS = [1, 2, 3, 5, 8, 9]


def _generate_lookup(rng):
    lookup = {"name": rng.choice(["Ana", "ana", "Bo", None]), "id": rng.choice(IDS[:8])}
    return rng.choice(
        [*[lookup] * 8, {"id": "99"}, {"name": "Bo"}, {}, "Ana", None, [lookup], 5]
    )


def _fields(rng):
    values = {"text": TEXTS, "number": NUMBERS, "date": TIMES, "time": TIMES}
    fields = {
        name: rng.choice(values[dtype]) for dtype in values for name in FIELDS[dtype]
    }
    fields |= {name: _generate_lookup(rng) for name in FIELDS["lookup"]}
    fields |= {
        "Stage": rng.choice(STAGES),
        "Moved_To__s": rng.choice(STAGES),
        "Pipeline": rng.choice(["Platform", "Platform", "platform", "", None]),
        "Currency": rng.choice(["INR", "USD", "usd", None]),
        "Exchange_Rate": rng.choice([1, 1, 1, 1.0, "1", 0.0125, 0, None]),
        "Financial_Year": rng.choice(["FY 2025-26", "FY2024-25", "fy2025-26", None]),
        "Converted__s": rng.choice([True, True, False, "true", "TRUE", 1, None]),
        "$review": {"Stage": "pending", "Amount": 0},
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.93}


def _generate_payload(rng):
    text = json.dumps(_fields(rng), separators=(",", ":"))
    malformed = [
        "",
        "null",
        "[]",
        f"[{text}]",
        text[: rng.randrange(len(text))],
        f"{text} x",
        "<p>",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.08
        else rng.choice([text, f" {text}\n"])
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_records(rng):
    keys = {
        (module, key)
        for module in SAMPLE_MODULES
        for key in IDS[:-2]
        if rng.random() < 0.7
    }
    keys -= {("Deals", "2"), ("Deals", "3")}
    keys |= {
        (module, f"x{n}")
        for module in ("Deals", "DealHistory", "Leads")
        for n in range(90)
    }
    return [
        {
            "module": module,
            "id": key,
            "payload": _generate_payload(rng),
            "modified_time": rng.choice(TIMES),
            "extracted_at": "stored",
            "is_deleted": rng.choice([0] * 6 + [1, 2]),
        }
        for module, key in sorted(keys)
    ]


def _generate_changes(rng):
    positions = {
        (
            rng.choice(SAMPLE_MODULES),
            rng.choice(RUN_IDS),
            rng.choice([1, 2, 10]),
            rng.randint(1, 11),
        )
        for _ in range(170)
    }
    return [
        {
            **dict(zip(("module", "run_id", "page_no", "pos"), position)),
            "id": rng.choice([*IDS, "1", "1", "x1", "x2", None]),
            "payload": _generate_payload(rng),
            "extracted_at": str(position),
        }
        for position in sorted(positions)
    ]


def _generate_snapshots(rng):
    days = [
        "2026-02-27",
        "2026-02-28",
        "2026-02-30",
        "2026-03-03",
        "2026-04-06",
        "2026-05-02",
        "x",
    ]
    return [
        {
            "snapshot_date": day,
            "deal_id": deal_id,
            "deal_name": rng.choice(["a", "", None]),
            "stage": rng.choice(["Demo", "Demo", "Trial", None]),
            "pipeline": rng.choice(["Platform", "", None]),
            "amount_inr": rng.choice([None, 0.0, -5.25, 1234.56, 50_000.0, 3e7]),
            "probability": rng.choice([None, 0.0, 12.5, 100.0]),
            "closing_date": rng.choice([None, date(2026, 5, 1), date(2026, 6, 1)]),
            "owner_name": rng.choice(["Ana", None]),
        }
        for day in days
        for deal_id in IDS
        if rng.random() < 0.7
    ]


def _generate_response_body(rng, tokens):
    invalid_records = [{}, None, 3, "x", []]
    records = [
        rng.choice(
            [{"id": rng.choice([*IDS, 7, None]), **_fields(rng)}] * 6 + invalid_records
        )
        for _ in range(rng.choice([0, 1, 2, 2, 3, 3]))
    ]
    page_info = {
        "more_records": rng.choice([True] * 7 + ["true", False, None]),
        "next_page_token": rng.choice(tokens[1:] * 3 + tokens),
    }
    envelope = {
        "data": rng.choice([records] * 12 + [{"id": "1"}, None, "none"]),
        "info": rng.choice([page_info] * 12 + ["none"]),
    }
    text = json.dumps(envelope, indent=rng.choice([None, 1]))
    return rng.choice(
        [text] * 12 + [text[:-1], text[: len(text) // 2], f"{text}]", "", None]
    )


def _generate_responses(rng):
    tokens = ["", None, "a", "b", "B", "c"]
    return [
        {
            "response_id": response_id,
            "pull_id": rng.randint(1, 30),
            "module": rng.choice(["Deals", "Leads", "no/such=module"]),
            "page_token": rng.choice([None, *tokens]),
            "http_status": rng.choice([200] * 14 + [204, 304, 429, 500]),
            "body": _generate_response_body(rng, tokens),
            "received_at": f"response {response_id}",
        }
        for response_id in rng.sample(range(1000), 330)
    ]


def tables(seed):
    """Generate all ten tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    run_dates = {
        1: "2026-05-02",
        2: "2026-05-03",
        3: "2026-05-04",
        5: "2026-05-03",
        9: "2026-05-01",
    }
    catalog_fields = {**FIELDS, "flag": ["Converted__s"], None: ["Stage", "Unused"]}
    return {
        "crm_records": _generate_records(rng),
        "crm_users": [
            {"id": k, "payload": _generate_payload(rng), "extracted_at": "old"}
            for k in IDS[:6]
        ],
        "sync_state": [
            {
                "module": name,
                "watermark": rng.choice(TIMES),
                "records_seen": rng.choice([None, 3]),
            }
            for name in (*MODULES[1:], "deals")
        ],
        "deal_snapshots": _generate_snapshots(rng),
        "change_feed": _shuffle_with_duplicates(rng, _generate_changes(rng)),
        "deleted_feed": [
            make_deletion(
                rng.choice(SAMPLE_MODULES),
                rng.choice([*IDS, "x3", None]),
                rng.choice(RUN_IDS),
            )
            for _ in range(90)
        ],
        "user_feed": _shuffle_with_duplicates(
            rng,
            [
                {
                    "id": key,
                    "payload": _generate_payload(rng),
                    "run_id": run,
                    "extracted_at": f"run {run}",
                }
                for key in IDS[3:9]
                for run in rng.sample(RUN_IDS, 2)
            ],
        ),
        "sync_runs": [
            make_sync_run(module, run, finished=(run, module) != (3, "Deals"), day=day)
            for run, day in run_dates.items()
            for module in (
                "Deals",
                "Notes",
                "deals",
                *rng.sample(MODULES[:3] + MODULES[4:8], 3),
            )
        ],
        "api_pages": _generate_responses(rng),
        "field_catalog": [
            {
                "module": module,
                "api_name": name,
                "field_no": rng.randint(48, 52),
                "data_type": dtype,
            }
            for module in ("Deals", "Leads", "Notes", "deals")
            for dtype, names in catalog_fields.items()
            for name in names[:3]
        ],
    }


def write(folder, seed):
    """Write `tables(seed)` to a data folder."""
    return create_data_folder(folder, **tables(seed))
