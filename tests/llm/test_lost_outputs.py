"""Shuffle outputs recomputed after executor loss must be consistent with the surviving outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from starloom.llm.language_model import backoff_scores
from starloom.llm.substring_dedup import remove_repeated_windows
from starloom.llm.suffix_dedup import find_repeated_spans
from tests.llm.corpora import to_multiset


class ShuffleOutputTracker:
    """Wrapper around Spark's MapOutputTracker, limited to shuffles registered after creation."""

    def __init__(self, spark: SparkSession) -> None:
        spark_env = spark.sparkContext._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().blockManagerId()
        self._earlier = self._all_ids()

    def outputs(self) -> dict[int, int]:
        new_ids = self._all_ids() - self._earlier
        return {
            shuffle_id: self._tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in new_ids
        }

    def lose_every_other_output(self) -> None:
        for shuffle_id, count in self.outputs().items():
            for map_index in range(0, count, 2):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._executor)

    def _all_ids(self) -> set[int]:
        return set(
            map(int, self._tracker.shuffleStatuses().keys().mkString(" ").split())
        )


@pytest.mark.parametrize(
    "operator", [find_repeated_spans, remove_repeated_windows, backoff_scores]
)
def test_result_is_unchanged_after_losing_half_of_shuffle_outputs(
    spark, awkward_docs, operator
):
    result_df = operator(awkward_docs)
    tracker = ShuffleOutputTracker(spark)
    baseline_rows = to_multiset(result_df)
    baseline_outputs = tracker.outputs()

    tracker.lose_every_other_output()
    assert 0 < sum(tracker.outputs().values()) <= sum(baseline_outputs.values()) / 2
    assert to_multiset(result_df) == baseline_rows
    assert tracker.outputs() == baseline_outputs
