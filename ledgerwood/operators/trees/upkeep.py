"""An activity store that is updated incrementally in stages, with one commit per stage.

Each stage reads the current forest from the store, then commits activities, links and ID counters
together with the outcome of each request. These outcomes make processing idempotent: a request that
has one is never reapplied, no matter how often or how late it is resubmitted.

Stage order also matters, because a rollup changes the caps of later adds. Every commit therefore
records the pending stages, so an interrupted run resumes exactly where it stopped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.trees.budgets import rollup, with_rolled_budgets
from ledgerwood.operators.trees.forest import TOTAL, Forest, with_link_counts
from ledgerwood.operators.trees.ids import FIRST_IDS, FreeIds
from ledgerwood.operators.trees.inserts import add_nodes
from ledgerwood.operators.trees.requests import filter_by_kind
from ledgerwood.operators.trees.reshaping import delete_subtrees
from ledgerwood.sources.schemas import SCHEMAS
from ledgerwood.sources.scratch import stage_and_count, staging_scope
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_stored_table

ADD, DELETE, ROLLUP = STAGES = ("add_node", "delete_node", "rollup")

# Pairs of stage and last request ID in its batch; the ID is None if the batch is empty.
StageSchedule = list[tuple[str, int | None]]


def get_batch_end_ids(requests: DataFrame, num_batches: int) -> list[int | None]:
    """Split the log into equal batches and return the last ID of each. Boundaries round down."""
    ids, count = stage_and_count(requests.select("request_id"))
    row_numbers = [count * batch // num_batches for batch in range(1, num_batches + 1)]
    boundaries = with_row_number(ids, [], ["request_id"], "place").filter(
        col("place").isin(row_numbers)
    )
    return list(
        map(dict(boundaries.select("place", "request_id").collect()).get, row_numbers)
    )


class ActivityStore:
    """Runs the stages on a store already loaded with activities, links and ``id_counters``."""

    def __init__(self, store: Store):
        if not store.last_with("id_counters"):
            raise FileNotFoundError(f"no activities were loaded into {store.root}")
        self.store = store

    def forest(self) -> Forest:
        """Read the forest with budgets widened to ``TOTAL``; precision limits apply only on load."""
        activities, links = (
            read_stored_table(self.store, table).select(*SCHEMAS[table].names)
            for table in ("activities", "activity_members")
        )
        widened = activities.withColumn("fin", col("fin").cast(TOTAL))
        return Forest(widened, links, self.store.read("id_counters"))

    def outcomes(self, kind: str) -> DataFrame | None:
        """Return the recorded outcomes for requests of ``kind``, or None if there are none."""
        table = f"{kind}_outcomes"
        return self.store.read_all(table) if self.store.last_with(table) else None

    def pending(self, requests: DataFrame, kind: str) -> DataFrame:
        submitted = filter_by_kind(requests, kind)
        processed = self.outcomes(kind)
        return (
            submitted
            if processed is None
            else submitted.join(processed, "request_id", "left_anti")
        )

    def listing(self) -> DataFrame:
        """Return each activity with its ``link_count`` and the ``request_id`` that added it."""
        forest = self.forest()
        add_outcomes = self.outcomes(ADD)
        activities = with_link_counts(forest.activities, forest.links)
        if add_outcomes is None:
            return activities.withColumn("request_id", lit(None).cast("long"))
        return activities.join(
            add_outcomes.select("m_id", "request_id").dropna(), "m_id", "left"
        )

    def apply(self, kind: str, requests: DataFrame, **metadata: object) -> None:
        """Apply the pending adds or deletes. Nothing is written if there are none."""
        with staging_scope():
            requests, count = stage_and_count(self.pending(requests, kind))
            if not count:
                return
            before = self.forest()
            next_ids = before.counters.first().asDict()
            if kind == ADD:
                free_ids = FreeIds(*map(next_ids.get, FreeIds._fields))
                after, outcomes = add_nodes(before, requests, free_ids)
            else:
                after, outcomes = delete_subtrees(before, requests)
            with self.store.commit(kind) as transaction:
                outcomes = transaction.write(f"{kind}_outcomes", outcomes)
                increments = dict.fromkeys(
                    ("m_id", "mer_node") if kind == ADD else (), "count(m_id)"
                )
                counters = outcomes.agg(
                    *(
                        expr(f"{next_ids[n]}L + {increments.get(n, 0)} AS {n}")
                        for n in FIRST_IDS
                    )
                )
                transaction.replace(**after.tables(), id_counters=counters)
                transaction.facts |= metadata

    def roll_up(self, **metadata: object) -> None:
        """Replace every derived budget with the sum of its children's budgets."""
        before = self.forest()
        with staging_scope(), self.store.commit(ROLLUP) as transaction:
            rolled_up = with_rolled_budgets(
                before.activities, rollup(before.activities)
            )
            transaction.replace(
                **Forest(rolled_up, before.links).tables(), id_counters=before.counters
            )
            transaction.facts |= metadata

    def catch_up(self, requests: DataFrame, num_batches: int) -> None:
        """Resume any interrupted run, then process new requests in batches of three stages each."""
        if num_batches < 1:
            raise ValueError("there must be at least one batch")
        checkpoints = (
            commit.facts
            for commit in reversed(self.store.commits())
            if "due" in commit.facts
        )
        new_requests, high_watermark = requests, None
        if checkpoint := next(checkpoints, None):
            self._work_off(
                checkpoint["due"], requests, high_watermark := checkpoint["through"]
            )
            if all(self.pending(requests, kind).isEmpty() for kind in (ADD, DELETE)):
                return
        if high_watermark is not None:
            new_requests = requests.filter(col("request_id") > high_watermark)
        with staging_scope():
            end_ids = [
                high_watermark if end_id is None else end_id
                for end_id in get_batch_end_ids(new_requests, num_batches)
            ]
        self._work_off(
            [(stage, end_id) for end_id in end_ids for stage in STAGES],
            requests,
            end_ids[-1],
        )

    def _work_off(
        self, schedule: StageSchedule, requests: DataFrame, high_watermark: int | None
    ) -> None:
        for next_index, (stage, end_id) in enumerate(schedule, 1):
            metadata = {"due": schedule[next_index:], "through": high_watermark}
            if stage == ROLLUP:
                self.roll_up(**metadata)
            elif end_id is not None:
                self.apply(
                    stage, requests.filter(col("request_id") <= end_id), **metadata
                )
