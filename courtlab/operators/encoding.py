"""One-hot encoding of categorical columns, with feature names for the resulting vector slots.

Indices and slots match MLlib's ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``.
Unlike those, an encoding is fitted on aggregated counts, accepts a column with a single label, and
is applied through built-in expressions, so scoring a row does not build a vector.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.functions.arrays import array_literal
from courtlab.operators.lookup import lookup_join
from courtlab.operators.numbering import add_row_number
from courtlab.operators.tally import COUNT, unpivot_labels
from courtlab.workspace import materialize

# Up to this many labels, scanning a literal map in frequency order is faster than a join.
_MAX_LITERAL_LABELS = 256

NO_SLOT = -1
DICTIONARY_SCHEMA = "column_name string, label string, label_index int"


def index_column(column: str) -> str:
    """Return the name of the label index column that ``Encoding.index`` adds for ``column``."""
    return f"{column}_index"


def _lookup_by_key(mapping: Mapping[str, int], column: str) -> Column:
    keys = array_literal(mapping, "string")
    values = array_literal(mapping.values(), "int")
    return F.try_element_at(F.map_from_arrays(keys, values), column)


def _count_labels(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    labels_df = unpivot_labels(counts_df.select(*columns, COUNT), columns)
    return labels_df.groupBy("column_name", "label").agg(F.sum(COUNT).alias(COUNT))


class Encoding(ABC):
    """A one-hot encoding that indexes labels by descending frequency, breaking ties by code point.

    ``sizes`` holds the number of labels per column. Each label has a vector slot, except for the
    column's last label, which is the baseline.
    """

    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, counts_df: DataFrame, columns: Sequence[str]) -> "Encoding":
        """Fit a ``LiteralEncoding`` if total cardinality is low, otherwise a ``TableEncoding``."""
        label_counts = _count_labels(counts_df, columns).take(_MAX_LITERAL_LABELS + 1)
        if len(label_counts) > _MAX_LITERAL_LABELS:
            return TableEncoding.fit(counts_df, columns)
        labels: dict[str, list[str]] = {column: [] for column in columns}
        for column, label, _ in sorted(
            label_counts, key=lambda row: (-row[COUNT], row.label)
        ):
            labels[column].append(label)
        return LiteralEncoding(labels)

    @abstractmethod
    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return one row per label, with schema ``DICTIONARY_SCHEMA``."""

    @abstractmethod
    def index(self, df: DataFrame) -> DataFrame:
        """Add each column's label index, which is null for a null or unknown label."""

    @abstractmethod
    def baseline(self, column: str) -> Column:
        """Return the column's baseline (reference) label, which has no slot."""

    @cached_property
    def slot_ranges(self) -> dict[str, range]:
        """The range of vector slots assigned to each column."""
        widths = [max(size - 1, 0) for size in self.sizes.values()]
        return {
            column: range(end - width, end)
            for column, width, end in zip(
                self.sizes, widths, accumulate(widths), strict=True
            )
        }

    @property
    def width(self) -> int:
        """The total number of vector slots."""
        return sum(map(len, self.slot_ranges.values()))

    def is_baseline(self) -> Column:
        """Return a predicate on dictionary rows that matches each column's last label."""
        return F.col("label_index") == _lookup_by_key(self.sizes, "column_name") - 1

    def features(self, spark: SparkSession) -> DataFrame:
        """Return each slot's column, label and ``feature`` name, e.g. ``zone_name_Center``."""
        offsets = {column: slots.start for column, slots in self.slot_ranges.items()}
        slot = (_lookup_by_key(offsets, "column_name") + F.col("label_index")).alias(
            "slot"
        )
        name = F.concat_ws("_", "column_name", "label").alias("feature")
        non_baseline_df = self.dictionary(spark).filter(~self.is_baseline())
        return non_baseline_df.select(slot, "column_name", "label", name)

    def name_slots(
        self, df: DataFrame, slot_col: str = "slot", output_col: str = "feature"
    ) -> DataFrame:
        """Add the feature name for each row's slot, or null if the slot is out of range."""
        names_df = self.features(df.sparkSession).select("slot", "feature")
        return lookup_join(
            df, names_df.toDF(slot_col, output_col), [slot_col], costly=True
        )

    def is_known(self) -> Column:
        """Return a predicate matching indexed rows whose labels are all in the encoding."""
        return F.expr(
            " AND ".join(f"`{index_column(name)}` IS NOT NULL" for name in self.sizes)
        )

    def slot(self, column: str) -> Column:
        """Return an indexed row's active slot for this column, or ``NO_SLOT`` if there is none."""
        slots = self.slot_ranges[column]
        index = f"`{index_column(column)}`"
        return F.expr(f"if({index} < {len(slots)}, {index} + {slots.start}, {NO_SLOT})")

    def active_slots(self) -> Column:
        """Return an indexed row's active (non-zero) slots in ascending order."""
        return F.array_remove(F.array(*map(self.slot, self.sizes)), NO_SLOT)

    def one_hot(self, column: str) -> Column:
        """Return an indexed row's one-hot encoding of this column as a 0/1 array."""
        zeros = F.array_repeat(F.lit(0), len(self.slot_ranges[column]))
        index = F.col(index_column(column))
        return F.transform(
            zeros, lambda _, position: index.eqNullSafe(position).cast("int")
        )

    def vectorize(self, df: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
        """Add an MLlib ``features`` vector of the one-hot slots followed by ``numeric_cols``."""
        df = self.index(df)
        varying_cols = [column for column, slots in self.slot_ranges.items() if slots]
        encoded_cols = [f"{column}_encoded" for column in varying_cols]
        for column in varying_cols:
            # Declare the cardinality in metadata so fitting the encoder does not scan the data.
            nominal_attr = {"type": "nominal", "num_vals": self.sizes[column]}
            df = df.withMetadata(index_column(column), {"ml_attr": nominal_attr})
        if varying_cols:
            encoder = OneHotEncoder(
                inputCols=list(map(index_column, varying_cols)), outputCols=encoded_cols
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*encoded_cols, *numeric_cols], outputCol="features"
        )
        return assembler.transform(df).drop(*encoded_cols)


@dataclass(frozen=True)
class TableEncoding(Encoding):
    """An encoding for any cardinality, applied by joining to a lookup ``table`` of labels."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, counts_df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a table of label indices and counts without collecting labels to the driver."""
        labels_df = materialize(_count_labels(counts_df, columns))
        sort_order = [F.desc(COUNT), "label"]
        if labels_df.rdd.getNumPartitions() == 1:
            index = (
                F.row_number().over(
                    Window.partitionBy("column_name").orderBy(*sort_order)
                )
                - 1
            )
            table = labels_df.withColumn("label_index", index)
        else:
            table = add_row_number(
                labels_df, ["column_name"], sort_order, "label_index"
            )
            table = materialize(
                table.withColumn("label_index", F.col("label_index").cast("int"))
            )
        sizes = dict(labels_df.groupBy("column_name").count().collect())
        return cls(table, {column: sizes.get(column, 0) for column in columns})

    def listed_if_few(self) -> Encoding:
        """Convert to a ``LiteralEncoding`` to avoid joins, or return ``self`` if too large."""
        if sum(self.sizes.values()) > _MAX_LITERAL_LABELS:
            return self
        labels: dict[str, list[str]] = {column: [] for column in self.sizes}
        for row in sorted(self.table.collect(), key=lambda row: row.label_index):
            labels[row.column_name].append(row.label)
        return LiteralEncoding(labels)

    def dictionary(self, spark: SparkSession) -> DataFrame:
        return self.table.select("column_name", "label", "label_index")

    def index(self, df: DataFrame) -> DataFrame:
        for column in self.sizes:
            indices_df = self._labels_of(column).toDF(column, index_column(column))
            df = lookup_join(df.drop(index_column(column)), indices_df, [column])
        return df

    def baseline(self, column: str) -> Column:
        return self._labels_of(column).agg(F.max_by("label", "label_index")).scalar()

    def _labels_of(self, column: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column).select(
            "label", "label_index"
        )


@dataclass(frozen=True)
class LiteralEncoding(Encoding):
    """A low-cardinality encoding that inlines ``labels``, in index order, as plan literals."""

    labels: Mapping[str, Sequence[str]]

    @cached_property
    def sizes(self) -> dict[str, int]:
        return {column: len(labels) for column, labels in self.labels.items()}

    @property
    def feature_names(self) -> list[str]:
        """The feature names in slot order."""
        return [
            f"{name}_{label}"
            for name, labels in self.labels.items()
            for label in labels[:-1]
        ]

    @cached_property
    def _searches(self) -> dict[str, Column]:
        return {
            index_column(column): _lookup_by_key(
                {label: i for i, label in enumerate(labels)}, column
            )
            for column, labels in self.labels.items()
        }

    def dictionary(self, spark: SparkSession) -> DataFrame:
        rows = [
            (column, label, i)
            for column, labels in self.labels.items()
            for i, label in enumerate(labels)
        ]
        return create_small_dataframe(spark, rows, DICTIONARY_SCHEMA).coalesce(1)

    def index(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._searches)

    def baseline(self, column: str) -> Column:
        return F.lit(self.labels[column][-1])

    def name_slots(
        self, df: DataFrame, slot_col: str = "slot", output_col: str = "feature"
    ) -> DataFrame:
        return df.withColumn(
            output_col, F.get(array_literal(self.feature_names, "string"), slot_col)
        )
