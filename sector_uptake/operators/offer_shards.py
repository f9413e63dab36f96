"""First-use candidates (offers) from every crawl month, sharded by repository for the incremental refresh.

A late-arriving file changes the history of a few repositories, whose earlier offers may come from any month. A second
copy of the offers is therefore partitioned by a hash of the repository name, so that Spark's dynamic partition pruning
scans only the partitions that the new offers hash to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.sources.landing import Landing
from sector_uptake.sources.outputs import Outputs
from sector_uptake.sources.stored import StoredTable

SHARDS = 64


class OfferShards:
    """A copy of ``offers_table``, hash-partitioned into ``shards`` partitions.

    Initialization backfills any missing batches. Using a new shard count triggers a full backfill.
    """

    def __init__(
        self, outputs: Outputs, offers_table: StoredTable, shards: int = SHARDS
    ) -> None:
        self._recorded = offers_table
        self._shard = F.pmod(F.xxhash64("nwo"), F.lit(shards)).cast("int")
        schema = f"{offers_table.schema.toDDL()}, offered_in string, shard int"
        self._filed = Landing(outputs, f"offers_in_{shards}_shards", schema)
        if missing_batches := offers_table.batches[
            max(map(int, self._filed.batches), default=0) :
        ]:
            df = offers_table.history(*missing_batches).withColumns(
                {"offered_in": F.col("batch"), "shard": self._shard}
            )
            self._filed.apply(f"{len(offers_table.batches):010d}", df, ["shard"])

    def known_before(self, batches: Sequence[str]) -> DataFrame:
        """Return the offers from all other batches for the repositories that appear in ``batches``."""
        # This predicate matches every row, but dynamic partition pruning requires a filter on this side of the join.
        month_filter = F.col("crawl_month").isin(
            [batch.partition(".")[0] for batch in batches]
        )
        new_keys = (
            self._recorded.read_batches(*batches)
            .filter(month_filter)
            .select(*REPO_KEY, self._shard.alias("shard"))
        )
        other_offers = self._filed.read().filter(
            ~F.col("offered_in").isin(list(batches))
        )
        matched_offers = other_offers.join(
            broadcast_if_small(new_keys), ["shard", *REPO_KEY], "left_semi"
        )
        return matched_offers.select(self._recorded.schema.names)
