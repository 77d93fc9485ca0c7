"""Referential integrity audits, to run before joining on foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dealmart.common import frames, joins
from dealmart.operators import payloads

USERS = "<users>"

# Each entry is (source module, lookup field, referenced module).
FOREIGN_KEYS = (
    ("Deals", "Owner", USERS),
    ("Leads", "Owner", USERS),
    ("Accounts", "Owner", USERS),
    ("Deals", "Account_Name", "Accounts"),
    ("Contacts", "Account_Name", "Accounts"),
    ("Leads", "Converted_Account", "Accounts"),
    ("DealHistory", "Potential_Name", "Deals"),
    ("Leads", "Converted_Deal", "Deals"),
    ("Leads", "Converted_Contact", "Contacts"),
)


def _extract_foreign_keys(records: DataFrame) -> DataFrame:
    """Return one row per live record and foreign key of its module, in a single scan and parse."""
    lookup_ids = payloads.project(
        payloads.live(records, *dict.fromkeys(module for module, _, _ in FOREIGN_KEYS)),
        {field: payloads.text(f"{field}.id") for _, field, _ in FOREIGN_KEYS},
        keep=["module AS source"],
    )
    stack_args = ", ".join(
        f"'{module}', '{module}.{field}', '{target}', {field}"
        for module, field, target in FOREIGN_KEYS
    )
    return (
        lookup_ids.selectExpr(
            "source",
            f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (linking, link, module, id)",
        )
        .filter("linking = source")
        .selectExpr("link", "module", "id", "1L AS records")
    )


def audit_referential_integrity(records: DataFrame, users: DataFrame) -> DataFrame:
    """Count null references and references to live, soft-deleted or missing rows per foreign key.

    References are pre-aggregated by target so that hot keys do not skew the join.
    """
    zero_counts = frames.create_literal_df(
        records.sparkSession,
        [
            {"link": f"{module}.{field}", "records": 0}
            for module, field, _ in FOREIGN_KEYS
        ],
        "link string, records bigint",
    )
    reference_counts = (
        frames.stack(_extract_foreign_keys(records), zero_counts)
        .groupBy("link", "module", "id")
        .agg(F.sum("records").alias("named"))
    )
    target_modules = sorted({target for _, _, target in FOREIGN_KEYS} - {USERS})
    targets = frames.stack(
        records.filter(col("module").isin(target_modules)).select(
            "module", "id", "is_deleted"
        ),
        users.selectExpr(f"'{USERS}' AS module", "id", "0 AS is_deleted"),
    )
    outcomes = {
        "records": "true",
        "unlinked": "id IS NULL",
        "resolved": "is_deleted = 0",
        "deleted": "is_deleted != 0",
        "absent": "id IS NOT NULL AND is_deleted IS NULL",
    }
    count_exprs = [
        expr(f"sum(IF({condition}, named, 0)) AS {name}")
        for name, condition in outcomes.items()
    ]
    return (
        reference_counts.join(targets, ["module", "id"], "left")
        .groupBy("link")
        .agg(*count_exprs)
    )


def orphan_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return history rows whose `deal_id` is null or references a soft-deleted or missing deal."""
    deals = records.filter("module = 'Deals'").selectExpr("id AS deal_id", "is_deleted")
    reason = (
        when(col("deal_id").isNull(), "no_reference")
        .when(col("is_deleted").isNull(), "absent")
        .otherwise("deleted")
    )
    return (
        joins.join_lookup(history, deals, "deal_id", spread_by="id")
        .filter("is_deleted IS DISTINCT FROM 0")
        .select("id", "deal_id", reason.alias("reason"))
    )
