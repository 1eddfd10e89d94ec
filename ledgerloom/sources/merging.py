"""Strategies for merging a batch into a keyed table. Each writes and returns only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, struct, when

from ledgerloom.operators.keyed import deduplicate_by_key
from ledgerloom.scratch import stage
from ledgerloom.sources.keyed_table import ADDED, REMOVED, Changes, KeyedTable


def insert_absent(table: KeyedTable, rows: DataFrame, label: str) -> Changes:
    """Insert rows whose key is not in the table, leaving existing rows unchanged.

    `rows` must have one row per key. It is read more than once, so stage it if it is expensive to compute.
    """
    return table.commit(
        label, added=rows.join(table.lookup(rows), table.spec.key, "left_anti")
    )


def upsert(table: KeyedTable, rows: DataFrame, label: str) -> Changes:
    """Insert `rows`, replacing existing rows with the same key. `rows` must have one row per key."""
    if table.is_blank():
        return table.commit(label, added=rows)
    return _commit_row_pairs(table, _join_stored_rows(table, rows), label)


def keep_first(
    table: KeyedTable,
    rows: DataFrame,
    label: str,
    order: Sequence[str] = ("message_id",),
) -> Changes:
    """Deduplicate by key, keeping the row that sorts first by `order` even if it arrives in a later batch."""
    deduped_df = deduplicate_by_key(
        rows.select(*table.spec.columns), table.spec.key, order
    )
    if table.is_blank():
        return table.commit(label, added=deduped_df)

    def build_sort_key(side: str) -> Column:
        return struct(*[col(f"{side}.{column}") for column in order])

    pairs_df = _join_stored_rows(table, deduped_df).filter(
        col("old").isNull() | (build_sort_key("new") < build_sort_key("old"))
    )
    return _commit_row_pairs(table, pairs_df, label)


def upsert_min_rows(
    table: KeyedTable, owned_keys: KeyedTable, rows: DataFrame, label: str
) -> Changes:
    """Upsert the minimum row seen per key, tracking keys in `owned_keys`. Rows written any other way are preserved.

    `rows` must have one row per key and is read more than once.
    """
    if not table.is_blank():
        unowned_df = table.lookup(rows).join(
            owned_keys.lookup(rows), table.spec.key, "left_anti"
        )
        rows = stage(rows.join(unowned_df, table.spec.key, "left_anti"))
    insert_absent(owned_keys, rows, label)
    return keep_first(
        table,
        rows,
        label,
        order=[name for name in table.spec.columns if name not in table.spec.key],
    )


def compute_changes_by_round(
    table: KeyedTable, rows: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Compute the changes from merging each round in order, as rows for `commit_marked` tagged with `round_no`.

    `rows` must have one row per key and round, and is read more than once. Nothing is written.
    `agg_func` selects from a key's rows up to each round, starting with the stored row:
    `F.first` inserts missing keys, `F.last` upserts, and `F.min` keeps the minimum.
    """
    key_cols = table.spec.key
    row_struct = struct(*table.spec.columns).alias("row")
    stored_df = table.lookup(rows).select(*key_cols, row_struct)
    candidates_df = rows.select(*key_cols, row_struct, "round_no").unionByName(
        stored_df, allowMissingColumns=True
    )
    window_spec = Window.partitionBy(*key_cols).orderBy(asc_nulls_first("round_no"))
    old, new = (
        agg_func("row").over(window_spec.rowsBetween(Window.unboundedPreceding, end))
        for end in (-1, 0)
    )
    return _diff_row_pairs(
        candidates_df.withColumns({"old": old, "new": new}).filter(
            "round_no is not null"
        ),
        "round_no",
    )


def accumulate(table: KeyedTable, deltas: DataFrame, label: str, count: str) -> Changes:
    """Add signed deltas, one per key, to the stored totals. Rows whose `count` column reaches 0 are deleted."""
    if table.is_blank():
        return table.commit(label, added=deltas.filter(col(count) != 0))

    def apply_delta(column: str) -> Column:
        value = col(f"new.{column}")
        if column not in table.spec.key:
            value = value + coalesce(col(f"old.{column}"), lit(0))
        return value.cast(table.spec.types[column]).alias(column)

    merged_row = when(
        apply_delta(count) != 0, struct(*map(apply_delta, table.spec.columns))
    )
    return _commit_row_pairs(
        table, _join_stored_rows(table, deltas).withColumn("new", merged_row), label
    )


def get_changed_groups(
    table: KeyedTable, changes: Changes, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the groups affected by the table's latest commit and all their rows, including unchanged ones."""
    groups_df = changes.signed().select(*group_cols).distinct()
    if changes.is_first:
        return groups_df, changes.added
    groups_df = stage(groups_df)
    return groups_df, table.lookup(groups_df, group_cols)


def replace_groups(
    table: KeyedTable, groups_df: DataFrame, rows: DataFrame, label: str
) -> Changes:
    """Overwrite the distinct groups in `groups_df` with `rows`, leaving all other groups unchanged."""
    if table.is_blank():
        return table.commit(label, added=rows)
    stored_df = table.lookup(groups_df, groups_df.columns)
    pairs_df = _pack_as_struct(table, rows, "new").join(
        _pack_as_struct(table, stored_df, "old"), table.spec.key, "full"
    )
    return _commit_row_pairs(table, pairs_df, label)


def _pack_as_struct(table: KeyedTable, rows: DataFrame, struct_name: str) -> DataFrame:
    return rows.select(*table.spec.key, struct(*table.spec.columns).alias(struct_name))


def _join_stored_rows(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Left join incoming rows (struct `new`) to stored rows (struct `old`) on the table's key."""
    rows = stage(rows)
    return _pack_as_struct(table, rows, "new").join(
        _pack_as_struct(table, table.lookup(rows), "old"), table.spec.key, "left"
    )


def _commit_row_pairs(table: KeyedTable, pairs_df: DataFrame, label: str) -> Changes:
    """Replace each `old` row with its `new` row where they differ. Either may be null."""
    return table.commit_marked(label, _diff_row_pairs(pairs_df))


def _diff_row_pairs(pairs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    unpivot_expr = f"inline(array(struct('{REMOVED}' as change, old as row), struct('{ADDED}' as change, new as row)))"
    changes_df = pairs_df.filter("not (old <=> new)").selectExpr(
        unpivot_expr, *passthrough_cols
    )
    return changes_df.filter("row is not null").select(
        "row.*", "change", *passthrough_cols
    )
