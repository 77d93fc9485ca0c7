"""Entity resolution for duplicate leads and contacts, which inflate lead counts.

Two records match if they share a name and either an email address or a company, or if one was
converted into the other. Email alone is not enough, as many records share a placeholder address.
Matching is transitive: a person who changed jobs but kept their email is still one person.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dealmart.common import frames, joins
from dealmart.common.components import connected_components
from dealmart.common.scratch import materialize

# The columns of the leads and contacts views that this module reads.
LEAD_COLUMNS = (
    "id",
    "full_name",
    "email",
    "company",
    "is_converted",
    "converted_contact_id",
)
CONTACT_COLUMNS = ("id", "full_name", "email", "account_name")


def _normalize_text(column: str) -> str:
    return f"nullif(lower(trim({column})), '')"


def _union_people(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Union both modules into one schema. `record` is `<module>/<id>`, so contacts sort first."""
    common_columns = (
        f"{_normalize_text('full_name')} AS name",
        f"{_normalize_text('email')} AS email",
    )
    return frames.stack(
        leads.selectExpr(
            "concat('Leads/', id) AS record",
            *common_columns,
            f"{_normalize_text('company')} AS company",
            "IF(is_converted = 1, concat('Contacts/', converted_contact_id), NULL) AS became",
        ),
        contacts.selectExpr(
            "concat('Contacts/', id) AS record",
            *common_columns,
            f"{_normalize_text('account_name')} AS company",
            "concat('Contacts/', id) AS became",
        ),
    )


def _find_matching_pairs(people: DataFrame) -> DataFrame:
    """Pair each record with the first record sharing a match key, instead of building all pairs."""
    match_keys = materialize(
        people.selectExpr(
            "record",
            """explode(array(
                array('email', name, email), array('company', name, company), array(became)
            )) AS parts""",
        )
        .filter("size(array_compact(parts)) = size(parts)")
        .selectExpr("record", "to_json(parts) AS trait")
    )
    duplicate_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("record").alias("first_record"), expr("count(*) AS records"))
        .filter("records > 1")
    )
    pairs = joins.join_lookup(
        match_keys, materialize(duplicate_keys), "trait", spread_by="record"
    )
    return pairs.select("record", "first_record")


def find_duplicates(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Map each duplicate to its canonical record, preferring contacts and then the lowest id."""
    components = connected_components(
        _find_matching_pairs(_union_people(leads, contacts))
    )
    return components.selectExpr(
        "split(node, '/', 2) AS surplus", "split(component, '/', 2) AS kept"
    ).selectExpr(
        "surplus[0] AS module",
        "surplus[1] AS id",
        "kept[0] AS kept_module",
        "kept[1] AS kept_id",
    )
