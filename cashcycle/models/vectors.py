"""Assemble feature columns into input vectors for the tree models, one vector per label."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    concat,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from cashcycle.models.categories import N_FOLDS, CategoryEncoding, assign_fold
from cashcycle.operators.code_tables import CodeTable
from cashcycle.operators.medians import table_medians
from cashcycle.operators.packs import MEMBERS, PART, is_packed, unpack
from cashcycle.runtime import run_concurrently, materialize
from cashcycle.session import get_shuffle_partitions, with_default_settings
from cashcycle.sources.filesystem import Location

# Flags the training rows (half of one fold) that an estimator may hold out for validation.
VALIDATION_COLUMN = "is_validation"

_MIN_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 250_000
_VALUES_PER_FILE = 500_000
_MAX_VALUES_PER_FILE = 8_000_000

# Maps each label to the numeric expressions that are averaged per category for target encoding.
Signals = Mapping[str, Sequence[Column]]

# Sentinel for a class label, whose signals are learned from the data. At most one label may use it.
BY_CLASS: Sequence[Column] = ()


def feature_vector_name(label: str) -> str:
    """Return the name of the feature vector column for a label."""
    return f"features_for_{label}"


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputation values and category encodings fitted on ``n_rows`` training rows.

    Numeric nulls are imputed with the column's exact median, and string columns are encoded with
    :class:`CategoryEncoding`. All-null columns are dropped. ``signal_labels`` holds the label of
    each signal, and ``class_label`` is the label that uses the class axes.
    """

    n_rows: int
    medians: dict[str, float]
    categories: CategoryEncoding
    signal_labels: list[str]
    class_label: str | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], signals: Signals, group: str
    ) -> FeatureEncoder | None:
        """Fit an encoder, assigning folds by ``group``. Return None if the input is empty.

        Packed and unpacked input produce the same encoder.
        """
        input_df, train_df = train_df, unpack(train_df)
        spark = train_df.sparkSession
        dtypes = dict(train_df.dtypes)
        string_cols = [name for name in columns if dtypes[name] == "string"]
        numeric_cols = [name for name in columns if dtypes[name] != "string"]
        labels = [label for label, exprs in signals.items() for _ in exprs]
        values = [value for exprs in signals.values() for value in exprs]
        (class_label,) = [
            label for label, exprs in signals.items() if exprs is BY_CLASS
        ] or [None]
        n_rows, non_null_counts, means = train_df.agg(
            F.count("*"),
            array(*map(F.count, string_cols)),
            array(*[zeroifnull(avg(value.cast("double"))) for value in values]),
        ).first()
        if not n_rows:
            return None

        string_cols = [
            name for name, count in zip(string_cols, non_null_counts) if count
        ]
        medians, categories = run_concurrently(
            spark,
            lambda: _compute_medians(input_df, numeric_cols, n_rows),
            lambda: CategoryEncoding.learn(
                train_df, string_cols, group, n_rows, values, means, class_label
            ),
        )
        medians = {
            name: median for name, median in medians.items() if median is not None
        }
        return cls(n_rows, medians, categories, labels, class_label)

    @classmethod
    def load(cls, folder: Location) -> FeatureEncoder:
        saved = json.loads((folder / "encoder.json").read_text())
        table = CodeTable(folder / "codes", **saved["categories"].pop("table"))
        return cls(
            **saved | {"categories": CategoryEncoding(table, **saved["categories"])}
        )

    def save(self, folder: Location) -> None:
        table = self.categories.table.copy_to(folder / "codes")
        table_metadata = {"columns": table.columns, "code_type": table.code_type}
        categories = vars(self.categories) | {"table": table_metadata}
        (folder / "encoder.json").write_text(
            json.dumps(vars(self) | {"categories": categories})
        )

    @property
    def labels(self) -> list[str]:
        """The labels that have a feature vector."""
        return list(
            dict.fromkeys([*self.signal_labels, *filter(None, [self.class_label])])
        )

    @property
    def names(self) -> list[str]:
        """The feature columns used by the models."""
        return [*self.medians, *self.categories.columns]

    @property
    def vectors(self) -> list[str]:
        """The vector columns that :meth:`encode` adds."""
        return [feature_vector_name(label) for label in self.labels]

    def slots(self, label: str) -> list[str]:
        """Return the source column of each element in the label's feature vector."""
        return [*self.medians, *[name for name, _ in self._codes_for(label)]]

    def encode(
        self,
        rows: DataFrame,
        ids: Sequence[str],
        keep_cols: Sequence[str],
        fold: Column | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Return ``keep_cols`` and the :attr:`vectors` for rows identified by ``ids``.

        If ``n_partitions`` is set, the rows are repartitioned before the vectors are built. Input
        may be packed if each pack's rows share the first of their ``ids`` and all string features.
        """
        # Columns shared within a pack are imputed and encoded once per pack.
        input_cols = set(rows.columns)
        shared_cols = list(takewhile(lambda name: name in input_cols, self.medians))
        member_cols = list(self.medians)[len(shared_cols) :]
        required_cols = dict.fromkeys([*keep_cols, *ids, *member_cols, PART, MEMBERS])
        passthrough_cols = [name for name in required_cols if name in input_cols]
        # Carry the numeric features through the joins as a single array column.
        numeric_array = self._filled(shared_cols).alias("_numbers")
        narrow_df = rows.select(
            *dict.fromkeys([*passthrough_cols, *self.categories.columns]), numeric_array
        )
        if is_packed(rows):
            encoded_df = self.categories.apply(narrow_df, [ids[0], PART], fold)
            encoded_df = unpack(self._with_codes(encoded_df, passthrough_cols))
            encoded_df = (
                encoded_df.repartition(n_partitions, *ids)
                if n_partitions
                else encoded_df
            )
        else:
            encoded_df = self.categories.apply(narrow_df, ids, fold, n_partitions)
            encoded_df = self._with_codes(encoded_df, passthrough_cols)
        vectors = []
        for label in self.labels:
            values = concat(
                "_numbers", self._filled(member_cols), f"_codes_for_{label}"
            )
            vectors.append(array_to_vector(values).alias(feature_vector_name(label)))
        return encoded_df.select(*keep_cols, *vectors)

    def _filled(self, names: Sequence[str]) -> Column:
        return _array_from_sql(
            f"coalesce({_as_double_sql(name)}, {self.medians[name]!r}D)"
            for name in names
        )

    def _with_codes(
        self, encoded_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_cols``, the numeric features and one array of codes per label."""
        code_arrays = []
        for label in self.labels:
            codes = _array_from_sql(
                f"`{name}_code`[{index}]" for name, index in self._codes_for(label)
            )
            code_arrays.append(codes.alias(f"_codes_for_{label}"))
        return encoded_df.select(*passthrough_cols, "_numbers", *code_arrays)

    def _codes_for(self, label: str) -> list[tuple[str, int]]:
        """Return (column, index) pairs for the frequency and the label's means or class axes."""
        code_slots = []
        for name, n_axes in zip(self.categories.columns, self.categories.n_axes):
            slot_labels = [label, *self.signal_labels, *[self.class_label] * n_axes]
            code_slots += [
                (name, index)
                for index, slot_label in enumerate(slot_labels)
                if slot_label == label
            ]
        return code_slots


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training rows, materialized once and shared by all models trained on them."""

    encoder: FeatureEncoder
    rows: DataFrame


def build_training_set(
    train_df: DataFrame,
    features: Sequence[str],
    ids: Sequence[str],
    signals: Signals,
    keep_cols: Sequence[str] = (),
) -> TrainingSet | None:
    """Fit an encoder and materialize the feature vectors, labels and ``keep_cols``.

    Rows that share the first of their ``ids`` get the same fold and ``VALIDATION_COLUMN`` value.
    The input may be packed, as for :meth:`FeatureEncoder.encode`. Return None if it is empty.
    """
    encoder = FeatureEncoder.fit(train_df, features, signals, group=ids[0])
    if encoder is None:
        return None
    output_cols = dict.fromkeys([*signals, *keep_cols])
    shuffle_partitions = get_shuffle_partitions(train_df.sparkSession)
    # Every training task, even an empty one, sends a full set of histograms per tree level.
    n_tasks = min(
        max(2, math.ceil(encoder.n_rows / _MIN_ROWS_PER_TASK)), shuffle_partitions
    )
    n_values = encoder.n_rows * sum(
        len(encoder.slots(label)) for label in encoder.labels
    )
    n_files = min(max(n_tasks, n_values // _VALUES_PER_FILE), shuffle_partitions)
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(encoder.n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_tasks = max(n_tasks, math.ceil(encoder.n_rows / _MAX_ROWS_PER_TASK))
    if n_waves > 1:
        # Spark would size the tasks by bytes on disk, a small fraction of what an estimator caches.
        n_tasks = n_waves * n_cores
    n_files = max(n_files, n_tasks, math.ceil(n_values / _MAX_VALUES_PER_FILE))
    passthrough_cols = list(dict.fromkeys(ids) | output_cols)
    encoded_df = encoder.encode(
        train_df, ids, passthrough_cols, assign_fold(ids[0]), n_files
    )
    if n_waves > 1:
        encoded_df = with_default_settings(
            encoded_df, {"spark.sql.files.minPartitionNum": str(n_tasks)}
        )
    # Sort for reproducibility: the estimators' random sampling depends on row order.
    sorted_df = encoded_df.sortWithinPartitions(*ids)
    is_validation = (pmod(xxhash64(ids[0]), lit(2 * N_FOLDS)) == 0).alias(
        VALIDATION_COLUMN
    )
    stored_df = materialize(
        sorted_df.select(*output_cols, is_validation, *encoder.vectors), wide=True
    )
    return TrainingSet(
        encoder, stored_df if n_waves > 1 else stored_df.coalesce(n_tasks)
    )


def _compute_medians(
    rows: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, float | None]:
    """Compute each column's median. Pack-level values are read once and weighted by pack size."""

    def compute_subset(
        df: DataFrame, names: list[str], weighted: bool
    ) -> dict[str, float | None]:
        if not names:
            return {}
        numeric_df = df.withColumns(
            {name: expr(_as_double_sql(name)) for name in names}
        )
        return table_medians(
            numeric_df, names, n_rows, size(MEMBERS) if weighted else None
        )

    input_cols = set(rows.columns)
    shared_medians, member_medians = run_concurrently(
        rows.sparkSession,
        lambda: compute_subset(
            rows, [name for name in columns if name in input_cols], is_packed(rows)
        ),
        lambda: compute_subset(
            unpack(rows), [name for name in columns if name not in input_cols], False
        ),
    )
    return {
        name: (shared_medians if name in input_cols else member_medians)[name]
        for name in columns
    }


def _array_from_sql(exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")


def _as_double_sql(column: str) -> str:
    """Return SQL that casts the column to double, treating overflowed ratios as null."""
    return f"if(abs(double(`{column}`)) < 1e300, double(`{column}`), NULL)"
