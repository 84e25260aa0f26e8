"""Change detection for the scene catalog, without storing the previous snapshot.

A catalog is summarised as one digest per scene start day. Two summaries differ on exactly the days
for which a scene eligible for matching was added, deleted or updated.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import row_hash
from emberline.functions.times import DAY_MS
from emberline.operators.matching import SCENE_COLUMNS
from emberline.operators.scenes import filter_cloud, flatten_scenes
from emberline.profiles import Satellite

# Days are counted from the Unix epoch and clamped between 0 and this day (in 2243), which bounds
# the size of a summary.
_LAST_DAY = 100_000


def compute_daily_digests(
    scenes: DataFrame, satellites: Sequence[Satellite], cloud_limit: float
) -> dict[str, str]:
    """Return an order-independent digest per day of the clear-scene columns used by matching."""
    clear_scenes = filter_cloud(flatten_scenes(scenes, satellites), cloud_limit)
    day = F.expr(f"least(greatest(time_start_ms div {DAY_MS}, 0), {_LAST_DAY})")
    digests = clear_scenes.groupBy(day).agg(
        F.sum(row_hash(*SCENE_COLUMNS).cast("decimal(20, 0)"))
    )
    return {str(day): str(digest) for day, digest in sorted(digests.collect())}


class CatalogChanges:
    """The diff of two ``compute_daily_digests`` results. If ``old`` is None, any day may differ."""

    def __init__(self, old: dict[str, str] | None, new: dict[str, str]) -> None:
        self._days: Sequence[int] = range(_LAST_DAY + 1)
        if old is not None:
            self._days = sorted({int(day) for day, _ in old.items() ^ new.items()})

    def any_between(self, start_ms: int, end_ms: int) -> bool:
        """Return whether a scene starting in this inclusive time range may have changed."""
        start_day, end_day = (
            min(max(ms // DAY_MS, 0), _LAST_DAY) for ms in (start_ms, end_ms)
        )
        return bisect_left(self._days, start_day) < bisect_right(self._days, end_day)
