"""Record validation: select the records that can be loaded without violating any constraint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.operators.constraints.checks import (
    find_record_level_violations,
    find_duplicate_values,
    materialize_cells,
)
from starloom.operators.constraints.declaration import Schema
from starloom.operators.constraints.records import explode_to_cells, to_typed_table
from starloom.operators.constraints.typed import find_matching_key_cells
from starloom.operators.joins import union_all
from starloom.operators.layout import rebalance_for_write
from starloom.sources.scratch import materialize

LOADED = "loaded"
DUPLICATE = "duplicate"
FOREIGN_KEY = "foreign_key"


class RecordValidation:
    """The validation status of each record, and typed tables of the valid records.

    A record is rejected for the first reason that applies: a record-level violation; ``duplicate``,
    a primary key or unique value used by an earlier record with no record-level violations; or
    ``foreign_key``, a reference to a missing or rejected record. Foreign keys are resolved
    regardless of arrival order.

    ``existing_tables`` holds the typed tables from earlier loads. Their rows count in foreign key
    and uniqueness checks. ``stored_keys`` holds only their key cells that match incoming records.
    """

    def __init__(
        self,
        records: DataFrame,
        schema: Schema,
        existing_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._schema = schema
        records = materialize(records)
        cells = materialize_cells(explode_to_cells(records, schema))
        self.stored_keys = cells.limit(0)
        if existing_tables:
            self.stored_keys = materialize(
                find_matching_key_cells(cells, existing_tables, schema)
            )
        cells = union_all([cells, self.stored_keys])
        rejected = materialize(_find_invalid_or_duplicate(cells))
        orphans = _cascade_foreign_key_rejections(
            cells.join(rejected, "record_id", "left_anti"), schema
        )
        with_status = records.join(rejected.unionByName(orphans), "record_id", "left")
        # Cluster by entity so that reading one table skips the files and pages of the others.
        clustered = rebalance_for_write(with_status, "entity").sortWithinPartitions(
            "entity", "status"
        )
        self.verdicts = materialize(clustered)

    def read(self, table_name: str) -> DataFrame:
        """Return the valid rows of a table, cast to its declared types."""
        return to_typed_table(
            self.verdicts.filter("status IS NULL"), self._schema[table_name]
        )

    def refused(self) -> DataFrame:
        """Return the rejected records in their original form, with their ``status``."""
        return self.verdicts.filter("status IS NOT NULL").drop("members")


def _find_invalid_or_duplicate(cells: DataFrame) -> DataFrame:
    invalid = find_record_level_violations(cells).drop("entity")
    duplicate_cells = find_duplicate_values(
        cells.join(invalid, "record_id", "left_anti")
    )
    duplicate_ids = (
        duplicate_cells.filter("record_id > first_record")
        .select("record_id")
        .distinct()
    )
    return invalid.unionByName(duplicate_ids.withColumn("status", lit(DUPLICATE)))


def _cascade_foreign_key_rejections(candidates: DataFrame, schema: Schema) -> DataFrame:
    """Find records that reference a parent missing from ``candidates``, and their descendants.

    One large join resolves every foreign key to its parent record. After that only rejected ids are
    propagated, once per table dependency level, or until convergence if a table references itself.
    """
    parents = candidates.filter("role = 'primary_key'").selectExpr(
        "entity AS parent", "key", "record_id AS parent_record"
    )
    resolved = candidates.filter("parent IS NOT NULL").join(
        parents, ["parent", "key"], "left"
    )
    references = materialize(resolved.select("record_id", "parent_record"))

    def find_children(rejected: DataFrame) -> DataFrame:
        rejected_parents = rejected.selectExpr("record_id AS parent_record")
        return references.join(rejected_parents, "parent_record", "left_semi").select(
            "record_id"
        )

    frontiers = [references.filter("parent_record IS NULL").select("record_id")]
    if any(table.name in table.parents for table in schema):
        while not frontiers[-1].isEmpty():
            frontiers.append(
                materialize(find_children(frontiers[-1]).subtract(union_all(frontiers)))
            )
    else:
        for _ in schema.generations()[2:]:
            frontiers.append(find_children(frontiers[-1]))
    return union_all(frontiers).distinct().withColumn("status", lit(FOREIGN_KEY))
