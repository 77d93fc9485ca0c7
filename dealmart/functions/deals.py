"""SQL expressions for deal stages, outcome flags and currency conversion."""

from dealmart import config
from dealmart.functions.sql import literal


def clean_stage(stage: str) -> str:
    """Map a raw stage to its report display name."""
    when_clauses = " ".join(
        f"WHEN {literal(raw_name)} THEN {literal(display_name)}"
        for raw_name, display_name in config.CLEAN_STAGE_NAMES.items()
    )
    return f"CASE {stage} {when_clauses} ELSE {stage} END"


def stage_order(stage: str) -> str:
    """Map a raw stage to its funnel sort order. Unknown and null stages sort last."""
    when_clauses = " ".join(
        f"WHEN {literal(raw_name)} THEN {sort_order}"
        for raw_name, sort_order in config.STAGE_ORDER.items()
    )
    return f"CASE {stage} {when_clauses} ELSE {config.UNKNOWN_STAGE_ORDER} END"


def is_won(stage: str) -> str:
    """Return 1 if the deal was won, else 0. All three outcome flags are null for a null stage."""
    return f"CAST({stage} = {literal(config.WON_STAGE)} AS INT)"


def is_lost(stage: str) -> str:
    """Return 1 if the deal was lost, else 0."""
    return f"CAST({stage} = {literal(config.LOST_STAGE)} AS INT)"


def is_open(stage: str) -> str:
    """Return 1 for any stage other than won or lost, including unknown stages."""
    closed_stages = f"{literal(config.WON_STAGE)}, {literal(config.LOST_STAGE)}"
    return f"CAST({stage} NOT IN ({closed_stages}) AS INT)"


def home_value(amount: str, exchange_rate: str) -> str:
    """Convert an amount to rupees by dividing by the exchange rate, which is quoted per rupee."""
    return f"try_divide({amount}, {exchange_rate})"
