"""Look up category codes for many string columns at once, at any cardinality.

Small code tables are broadcast. Columns with large code tables are unpivoted together into long
format, with one narrow record per row and column. These records are joined to their codes in a
single join and aggregated back per row, so the wide rows are shuffled only once, regardless of the
number of columns.

Even a broadcast join copies every row, so for large inputs, low-cardinality columns are looked up
in a map literal instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    map_from_entries,
    posexplode,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from cashcycle.operators.joins import lookup_join, salted_lookup_join
from cashcycle.runtime import create_scratch_dir
from cashcycle.session import fits_broadcast
from cashcycle.sources.filesystem import Location

Pick = Callable[[Column], Column]

# A map lookup is a linear scan, which is faster than a join up to about this many entries.
_MAX_MAP_ENTRIES = 128


@dataclass(frozen=True)
class CodeTable:
    """Lookup table from column ``position`` and ``category`` (including null) to ``code``."""

    folder: Location
    columns: list[str]
    code_type: str

    @classmethod
    def store(cls, entries: DataFrame, columns: Sequence[str]) -> CodeTable:
        """Write one entry per position and category to scratch space, partitioned by position."""
        spark = entries.sparkSession
        folder = Location(spark, create_scratch_dir(spark)) / "codes"
        return cls(folder, list(columns), dict(entries.dtypes)["code"])._write(entries)

    def copy_to(self, folder: Location) -> CodeTable:
        return replace(self, folder=folder)._write(self.entries(self.columns))

    def entries(self, columns: Sequence[str]) -> DataFrame:
        """Read the entries for the given columns, scanning only their partitions."""
        schema = f"position INT, category STRING, code {self.code_type}"
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        if list(columns) == self.columns:
            return reader.parquet(self.folder.path)
        folders = [
            self.folder / f"position={self.columns.index(name)}" for name in columns
        ]
        return reader.parquet(*[folder.path for folder in folders if folder.exists()])

    def attach(
        self,
        df: DataFrame,
        ids: Sequence[str],
        transform: Pick = lambda code: code,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Add ``<column>_code`` for each column: ``transform(code)``, or null if unseen.

        Skewed categories are salted by ``ids``, which ``transform`` may also reference. If
        ``n_partitions`` is set, the result is repartitioned by ``ids``. That shuffle runs before
        the codes from the small tables widen the rows.
        """
        if fits_broadcast(all_entries := self.entries(self.columns)):
            small_tables = dict.fromkeys(self.columns, _keyed_entries(all_entries))
        else:
            tables = {name: self.entries([name]) for name in self.columns}
            small_tables = {
                name: _keyed_entries(entries)
                for name, entries in tables.items()
                if fits_broadcast(entries)
            }
        code_maps = self._maps if small_tables and not fits_broadcast(df) else {}
        if high_cardinality_cols := [
            name for name in self.columns if name not in small_tables
        ]:
            df = self._attach_in_long_form(df, ids, high_cardinality_cols, transform)
        if n_partitions:
            df = df.repartition(n_partitions, *ids)
        joined_df, codes = df, {}
        for index, (name, table) in enumerate(small_tables.items()):
            if name in code_maps:
                codes[name] = try_element_at(code_maps[name], expr(self._key_of(name)))
                continue
            # The join key includes the position, so a multi-column table is broadcast only once.
            lookup_df = broadcast(table.toDF(f"_key{index}", f"_code{index}"))
            joined_df = joined_df.join(
                lookup_df, expr(f"{self._key_of(name)} = _key{index}"), "left"
            )
            codes[name] = col(f"_code{index}")
        code_cols = [
            transform(code).alias(f"{name}_code") for name, code in codes.items()
        ]
        return joined_df.select(*df.columns, *code_cols)

    @cached_property
    def _maps(self) -> dict[str, Column]:
        """A map literal from lookup key to code for each low-cardinality column."""
        entries = self.entries(self.columns)
        low_cardinality_df = (
            entries.groupBy("position").count().filter(col("count") <= _MAX_MAP_ENTRIES)
        )
        keyed_df = _keyed_entries(
            entries.join(broadcast(low_cardinality_df), "position", "left_semi"),
            "position",
        )
        json_expr = to_json(map_from_entries(collect_list(struct("_key", "_code"))))
        return {
            self.columns[position]: from_json(
                lit(map_json), f"map<string, {self.code_type}>"
            )
            for position, map_json in keyed_df.groupBy("position")
            .agg(json_expr)
            .collect()
        }

    def _attach_in_long_form(
        self, df: DataFrame, ids: Sequence[str], columns: Sequence[str], transform: Pick
    ) -> DataFrame:
        keys = expr(f"array({', '.join(map(self._key_of, columns))})")
        # Hash the categories to distinguish rows with duplicate ids.
        df = df.withColumn("_row", xxhash64(keys))
        row_key = [*ids, "_row"]
        long_df = df.select(*row_key, posexplode(keys).alias("_at", "_key"))
        matched_df = salted_lookup_join(
            long_df, _keyed_entries(self.entries(columns)), ["_key"], ids, "inner"
        )
        code = transform(col("_code"))
        codes = [
            any_value(when(col("_at") == index, code), True).alias(f"{name}_code")
            for index, name in enumerate(columns)
        ]
        return lookup_join(df, matched_df.groupBy(*row_key).agg(*codes), row_key).drop(
            "_row"
        )

    def _key_of(self, column: str) -> str:
        return f"concat_ws(':', '{self.columns.index(column)}', `{column}`)"

    def _write(self, entries: DataFrame) -> CodeTable:
        entries.write.parquet(self.folder.path, partitionBy="position")
        return self


def _keyed_entries(entries: DataFrame, *keep_cols: str) -> DataFrame:
    key = "concat_ws(':', string(position), category) AS _key"
    return entries.selectExpr(key, "code AS _code", *keep_cols)
