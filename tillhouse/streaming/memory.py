"""Non-expiring job state per device, user or order, backed by Spark's state store."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.session import materialize
from tillhouse.sinks.tables import MergeFunction, Table


@dataclass(frozen=True, kw_only=True)
class StateTable(Table):
    """State rows merged by ``key`` and grouped by ``scope``, a subset of the key with few rows per value.

    A micro-batch's cost depends on its own size rather than total state size, and state never expires. A streaming
    aggregation emits only new values, while corrections also need the old ones. State therefore lives in a separate
    streaming query over a request table: each batch first looks up its scopes, then writes their updated rows.
    Both steps issue one request per scope, so hot keys cause no skew. The table itself stores the lookup results.
    """

    key: Sequence[str]
    scope: Sequence[str]
    merge: MergeFunction

    @contextmanager
    def updating(
        self, updates_df: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame | None, DataFrame]]:
        """Merge ``updates_df`` into the state and yield all rows of the affected scopes, before and after the merge.

        The prior state is None for the first batch. State is saved while the block runs. Replays yield the same rows.
        """
        before_df = None
        after_df = self.merge(self.typed(updates_df), self.key)
        if batch_id > 0:
            after_df = materialize(after_df)
            before_df = self._recall(after_df.select(*self.scope).distinct(), batch_id)
            after_df = self.merge(union_by_name(before_df, after_df), self.key)
        agg_df = aggregate_by_key(
            after_df,
            self.scope,
            f"collect_list(struct({', '.join(self.columns)})) AS remembered",
        )
        written_df = self._requests().append(
            agg_df.selectExpr("*", f"{2 * batch_id} AS turn"), 2 * batch_id
        )
        with self._serving(self._state().writeStream.format("noop")):
            yield before_df, written_df.selectExpr("inline(remembered)")

    def _recall(self, scopes_df: DataFrame, batch_id: int) -> DataFrame:
        def write_lookup_results(state_df: DataFrame, _: int) -> None:
            self.write(state_df.selectExpr("inline(remembered)"), batch_id - 1)

        if self.batch_count() < batch_id:
            self._requests().write(
                scopes_df.selectExpr("*", "NULL AS remembered", "NULL AS turn"),
                2 * batch_id - 1,
            )
            with self._serving(
                self._state().writeStream.foreachBatch(write_lookup_results)
            ):
                pass
        return self.batch(batch_id - 1)

    def _requests(self) -> Table:
        scope_schema = ", ".join(f"{name} {self._types[name]}" for name in self.scope)
        schema = f"{scope_schema}, remembered array<struct<{self.schema}>>, turn bigint"
        return Table(f"{self.name}_requests", schema, location=self.location)

    def _state(self) -> DataFrame:
        return aggregate_by_key(
            self._requests().stream(),
            self.scope,
            "max_by(remembered, turn) AS remembered",
        )

    @contextmanager
    def _serving(self, writer: DataStreamWriter) -> Iterator[None]:
        """Process pending state requests while the block runs, then wait for the query to finish."""
        query = writer.trigger(availableNow=True).start(
            outputMode="update", checkpointLocation=f"{self.path}/_state"
        )
        try:
            yield
            query.awaitTermination()
        finally:
            query.stop()
