"""Derive a stage change log from the stream of deal versions.

Each version's deal ID, arrival order, stage and previous stage are stored partitioned by run, and a
separate table holds each deal's latest stage. A micro-batch recomputes previous stages from its
earliest run onward. Usually that is only the latest run, but a late-arriving page also corrects the
changes that follow it. Earlier runs are never read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from dealmart.common import frames, joins, ordering
from dealmart.common.scratch import Materializer, workspace
from dealmart.operators import merge, payloads, timeline
from dealmart.session import run_concurrently
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import schema
from dealmart.sources.table import VersionedTable
from dealmart.streaming.job import StreamJob

_ARRIVAL_COLUMN_TYPES = dict.fromkeys(merge.ARRIVAL_ORDER, "long")
_LATEST_STAGE_SCHEMA = schema(deal_id="string", stage="string")
_PULLED_STAGES_SCHEMA = schema(
    **_ARRIVAL_COLUMN_TYPES,
    deal_id="string",
    stage="string",
    previous=schema(stage="string"),
)
_CHANGES_SCHEMA = schema(
    **_ARRIVAL_COLUMN_TYPES, deal_id="string", from_stage="string", to_stage="string"
)


def _extract_stages(df: DataFrame, *extra_cols: str) -> DataFrame:
    deals_df = df.filter(timeline.IS_VALID_DEAL)
    return payloads.project(
        deals_df, {"stage": payloads.text("Stage")}, ["id AS deal_id", *extra_cols]
    )


def _detect_stage_changes(linked_df: DataFrame) -> DataFrame:
    changed_df = linked_df.filter(
        "previous IS NOT NULL AND previous.stage IS DISTINCT FROM stage"
    )
    return changed_df.selectExpr(
        "*", "previous.stage AS from_stage", "stage AS to_stage"
    )


class StageChangeStream(StreamJob):
    """Maintains the `changes` table in `folder`. A deal's stored record is its first version."""

    def __init__(self, records: DataFrame, changes: DataFrame, folder: str):
        super().__init__(_extract_stages(changes, *merge.ARRIVAL_ORDER), folder)
        spark = records.sparkSession
        self.records = records
        self.last = KeyedTable(
            spark, f"{folder}/last_stages", _LATEST_STAGE_SCHEMA, ["deal_id"]
        )
        self.pulled = VersionedTable(
            spark, f"{folder}/pulled_versions", _PULLED_STAGES_SCHEMA, "run_id"
        )
        self.changes = VersionedTable(
            spark, f"{folder}/changes", _CHANGES_SCHEMA, "run_id"
        )

    def prepare(self) -> None:
        """Snapshot the stored stages on first start, before an extract can overwrite them."""
        if not self.last.exists():
            self.last.replace(_extract_stages(self.records))

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the version history, then update the log and latest stages."""
        with frames.cached(batch_df), workspace(
            self.records.sparkSession
        ) as materialize:
            run_ids = {
                row.run_id for row in batch_df.select("run_id").distinct().collect()
            }
            if not run_ids:
                return
            is_recent = col("run_id") >= min(run_ids)
            stale_runs = run_ids | {
                run
                for run in map(int, self.pulled.commit.folders)
                if run > min(run_ids)
            }
            linked_df = self._linked(
                self.pulled.read().filter(is_recent), batch_df, materialize
            )
            self.pulled.replace_partitions(linked_df, stale_runs)

            recent_df = self.pulled.read().filter(is_recent)
            latest_df = frames.latest(
                recent_df.drop("previous"), ["deal_id"], merge.ARRIVAL_ORDER
            )
            updates_df = latest_df.join(
                batch_df, merge.ARRIVAL_ORDER, "left_semi"
            ).select(*_LATEST_STAGE_SCHEMA.names)
            run_concurrently(
                self.records.sparkSession,
                lambda: self.changes.replace_partitions(
                    _detect_stage_changes(recent_df), stale_runs
                ),
                lambda: self.last.upsert(updates_df),
            )

    def result(self) -> DataFrame:
        """Return the stage change log."""
        return self.changes.read()

    def _linked(
        self, recent_df: DataFrame, batch_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Deduplicate the recent and incoming versions and add the previous stage to each.

        A deal's baseline is the stage preceding its first recent version, or its latest known
        stage if it has no recent versions.
        """
        latest_df = self.last.matching(
            batch_df, joins.measure_size(batch_df.select("deal_id"))
        )
        candidates_df = frames.stack(
            recent_df.selectExpr("*", "0 AS choice"),
            latest_df.selectExpr("deal_id", "struct(stage) AS previous", "1 AS choice"),
        )
        baseline = min_by("previous", struct("choice", *merge.ARRIVAL_ORDER)).alias(
            "previous"
        )
        baseline_df = (
            candidates_df.groupBy("deal_id")
            .agg(baseline)
            .filter("previous IS NOT NULL")
        )
        versions_df = frames.stack(
            recent_df.drop("previous").unionByName(batch_df).distinct(),
            baseline_df.select("deal_id", "previous.stage"),
        )
        linked_df = ordering.with_previous(
            materialize(versions_df), "deal_id", merge.ARRIVAL_ORDER, ["stage"]
        )
        return linked_df.filter("run_id IS NOT NULL")
