"""Incrementally maintain bookings by fiscal year as deals are edited, reopened and deleted.

A narrow state table holds each deal's latest event. Each micro-batch subtracts its deals' old
contributions from the totals and adds the new ones. Sums are stored as whole numbers to avoid
floating-point drift, and are committed with the batch ID so that no batch is counted twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, struct, try_divide
from pyspark.sql.types import ArrayType

from dealmart.common import frames, joins
from dealmart.functions import money
from dealmart.operators import bookings, timeline
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import schema
from dealmart.sources.table import VersionedTable
from dealmart.streaming.job import StreamJob

_DEAL_COLUMNS = ("is_won", "closing_date", "fiscal_year", "amount_inr")
_DEALS_SCHEMA = schema(
    id="string",
    run_id="long",
    is_deletion="boolean",
    page_no="long",
    pos="long",
    is_won="integer",
    closing_date="date",
    fiscal_year="string",
    amount_inr="double",
)
_SUM_COLUMN_TYPES = {
    "deals": "long",
    "priced": "long",
    "rupees": "double",
    "steps": "double",
}
_TOTALS_SCHEMA = schema(
    fiscal_year="string",
    deals_won="long",
    revenue_inr="double",
    avg_deal_inr="double",
    sums=ArrayType(schema(outsized="double", **_SUM_COLUMN_TYPES)),
)
# Amounts of at least this magnitude are summed separately, as retracting them would lose precision.
_LARGE_AMOUNT_THRESHOLD = "1e12"


def _compute_deltas(deals_df: DataFrame, sign: int) -> DataFrame:
    rupees_expr, steps_expr = money.split_amount("amount_inr")
    return deals_df.filter(bookings.IS_BOOKED).selectExpr(
        "fiscal_year",
        f"IF(abs(amount_inr) < {_LARGE_AMOUNT_THRESHOLD}, NULL, amount_inr) AS outsized",
        f"{sign}L AS deals",
        f"IF(amount_inr IS NULL, 0L, {sign}L) AS priced",
        f"{sign} * {rupees_expr} AS rupees",
        f"{sign} * {steps_expr} AS steps",
    )


def _aggregate_totals(*contribution_dfs: DataFrame) -> DataFrame:
    sums_df = (
        frames.stack(*contribution_dfs)
        .groupBy("fiscal_year", "outsized")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
        .filter("deals > 0")
    )
    revenue = expr(
        f"IF(sum(priced) > 0, {money.combine_amount_parts('sum(rupees)', 'sum(steps)')}, NULL)"
    )
    return sums_df.groupBy("fiscal_year").agg(
        F.sum("deals").alias("deals_won"),
        F.round(revenue, 2).alias("revenue_inr"),
        F.round(try_divide(revenue, F.sum("priced")), 2).alias("avg_deal_inr"),
        collect_list(struct("outsized", *_SUM_COLUMN_TYPES)).alias("sums"),
    )


class BookingsStream(StreamJob):
    """Maintains the `totals` table in `folder`, initialized from the stored `records`."""

    def __init__(
        self, records: DataFrame, changes: DataFrame, deletions: DataFrame, folder: str
    ):
        super().__init__(
            timeline.feed_events(changes, deletions, _DEAL_COLUMNS), folder
        )
        self.records = records
        self.deals = KeyedTable(
            records.sparkSession, f"{folder}/deals", _DEALS_SCHEMA, ["id"]
        )
        self.totals = VersionedTable(
            records.sparkSession, f"{folder}/totals", _TOTALS_SCHEMA
        )

    def prepare(self) -> None:
        """Initialize the deal state and totals from the stored bookings on the first run."""
        if not self.totals.exists():
            booked_df = timeline.stored_events(self.records, _DEAL_COLUMNS).filter(
                bookings.IS_BOOKED
            )
            self.deals.replace(
                frames.stack(
                    booked_df, frames.create_empty_df(self.deals.spark, _DEALS_SCHEMA)
                )
            )
            self.totals.replace(
                _aggregate_totals(_compute_deltas(self.deals.read(), 1))
            )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals first, as they need the old deal state, then upsert the deals."""
        with frames.cached(batch_df):
            old_df = self.deals.matching(
                batch_df, joins.measure_size(batch_df.select("id"))
            )
            new_df = frames.latest(old_df.unionByName(batch_df), ["id"], timeline.ORDER)
            if self.totals.commit.notes.get("batch_id") != batch_id:
                sums_df = self.totals.read().select("fiscal_year", inline("sums"))
                totals_df = _aggregate_totals(
                    sums_df, _compute_deltas(old_df, -1), _compute_deltas(new_df, 1)
                )
                self.totals.replace(totals_df, batch_id=batch_id)
            self.deals.upsert(new_df.subtract(old_df.select(new_df.columns)))

    def result(self) -> DataFrame:
        """Return bookings per fiscal year."""
        return self.totals.read().drop("sums")
