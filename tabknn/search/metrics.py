"""Distance metrics for mixed numeric and categorical columns, and for array columns."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tabknn.functions import distance
from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import is_finite
from tabknn.kernels.rows import CATEGORIES, NUMBERS, DistanceFormula

NORMS = ("euclidean", "manhattan", "cosine")


class Metric(ABC):
    """Base class that defines a distance between rows and how their features are encoded for search."""

    norm: str
    # When few cells can be pruned, larger cells reduce how often each query is replicated.
    cell_size_factor = 1

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """The input columns used to compute the distance."""

    @property
    def must_match(self) -> list[str]:
        """Integer SQL expressions that must be equal for two rows to be comparable."""
        return []

    @abstractmethod
    def formula(self, schema: StructType) -> DistanceFormula:
        """Return the distance formula for the encoded rows of a table with this schema."""

    @abstractmethod
    def _arrays(self) -> tuple[str, str]:
        """Return the SQL expressions for a row's numeric and categorical feature arrays."""

    def encode(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select ``extra_exprs`` plus the features, encoded as the arrays ``NUMBERS`` and ``CATEGORIES``."""
        numeric_expr, categorical_expr = self._arrays()
        numeric_expr = f"cast({numeric_expr} AS {self._numbers_type(df.schema)})"
        categorical_expr = f"cast({categorical_expr} AS array<string>)"
        return df.selectExpr(
            *extra_exprs,
            f"{numeric_expr} AS {NUMBERS}",
            f"{categorical_expr} AS {CATEGORIES}",
        )

    def _numbers_type(self, schema: StructType) -> str:
        return "array<double>"

    def _check_norm(self) -> None:
        if self.norm not in NORMS:
            raise ValueError(f"norm must be one of {NORMS}, not {self.norm!r}")


@dataclass(frozen=True)
class MixedMetric(Metric):
    """Distance between rows with numeric and categorical features.

    Each component is weighted by its share of the features: the ``norm`` of the numeric differences is multiplied by
    ``len(numeric) / len(features)``, and the number of categorical mismatches is divided by ``len(features)``.
    ``weights`` scale a feature's difference or mismatch. Unweighted float columns are subtracted in float32.
    Under the cosine norm, an all-zero row is at distance 1 from every row.

    Numeric features must be finite and non-null, and have the same types in both tables. Categorical comparison is
    null-safe: a null matches only another null.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    norm: str = "euclidean"
    weights: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._check_norm()
        if not self.features:
            raise ValueError("a metric needs at least one feature")
        if not all(0 <= weight < float("inf") for weight in self.weights.values()):
            raise ValueError("weights must be finite and at least 0")

    @classmethod
    def from_schema(
        cls, schema: StructType, features: Sequence[str], norm: str = "euclidean"
    ) -> MixedMetric:
        """Infer numeric and categorical (string) features from the schema. Other types raise ``TypeError``."""
        numeric, categorical = [], []
        for name in features:
            data_type = schema[name].dataType
            if isinstance(data_type, NumericType):
                numeric.append(name)
            elif isinstance(data_type, (StringType, CharType, VarcharType)):
                categorical.append(name)
            else:
                raise TypeError(
                    f"feature {name!r} has type {data_type.simpleString()}, which is neither number nor text"
                )
        return cls(tuple(numeric), tuple(categorical), norm)

    def only(self, features: Sequence[str]) -> MixedMetric:
        """Return a copy restricted to ``features``, with the numeric and categorical shares recomputed."""
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name in features),
            categorical=tuple(name for name in self.categorical if name in features),
        )

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def formula(self, schema: StructType) -> DistanceFormula:
        float32_indices = [
            i
            for i, name in enumerate(self._counted(self.numeric))
            if self._is_narrow(schema[name])
        ]
        return DistanceFormula(
            self.norm,
            float32_indices,
            self._mismatch_weights,
            self._numeric_share,
            len(self.features),
        )

    def halves(self, schema: StructType, prefix: str) -> tuple[str, str]:
        """Return SQL expressions for the numeric and categorical distance components of a joined pair of rows.

        The second row's columns start with ``prefix``. The components sum to the distance that a search returns.
        """
        prefixes = ("", prefix)
        numeric = [
            (name, self._is_narrow(schema[name]))
            for name in self._counted(self.numeric)
        ]
        numeric_exprs = [
            [
                quote(side + name) if is_float32 else self._wide(name, side)
                for name, is_float32 in numeric
            ]
            for side in prefixes
        ]
        categorical_exprs = [
            [quote(side + name) for name in self._counted(self.categorical)]
            for side in prefixes
        ]
        norm_exprs = {
            "euclidean": distance.euclidean(*numeric_exprs),
            "manhattan": distance.manhattan(*numeric_exprs),
            "cosine": f"coalesce({distance.cosine(*numeric_exprs)}, 1D)",
        }
        mismatches = distance.hamming_distance(
            *categorical_exprs, self._mismatch_weights
        )
        return (
            f"{norm_exprs[self.norm]} * {literal(self._numeric_share)}",
            f"{mismatches} / {len(self.features)}",
        )

    def _arrays(self) -> tuple[str, str]:
        numeric = self._counted(self.numeric)
        numeric_exprs = [self._wide(name) for name in numeric]
        all_finite = (
            " + ".join(["0D", *(f"0D * {expr}" for expr in numeric_exprs)]) + " = 0"
        )
        error_message = literal(
            f"one of {', '.join(numeric)} is null, NaN or infinite; fill or drop such rows first"
        )
        categories = ", ".join(
            f"string({quote(name)})" for name in self._counted(self.categorical)
        )
        return (
            f"if({all_finite}, array({', '.join(numeric_exprs)}), raise_error({error_message}))",
            f"array({categories})",
        )

    @property
    def _numeric_share(self) -> float:
        return len(self.numeric) / len(self.features)

    @property
    def _mismatch_weights(self) -> list[float]:
        return [
            float(self.weights.get(name, 1)) for name in self._counted(self.categorical)
        ]

    def _counted(self, names: Sequence[str]) -> list[str]:
        return [name for name in names if self.weights.get(name, 1)]

    def _is_narrow(self, column: StructField) -> bool:
        return (
            isinstance(column.dataType, FloatType)
            and column.name not in self.weights
            and self.norm != "cosine"
        )

    def _wide(self, name: str, prefix: str = "") -> str:
        value = f"double({quote(prefix + name)})"
        return (
            f"({value} * {literal(self.weights[name])})"
            if name in self.weights
            else value
        )


@dataclass(frozen=True)
class VectorMetric(Metric):
    """Double-precision distance between the ``usable`` arrays of a column. Neighbors must have the same length."""

    column: str
    norm: str = "euclidean"
    cell_size_factor: float = 32

    def __post_init__(self) -> None:
        self._check_norm()

    @property
    def usable(self) -> str:
        """SQL predicate for a valid vector: non-empty, all finite and, for cosine distance, not all zeros."""
        vector = quote(self.column)
        finite = f"array_size({vector}) > 0 AND forall({vector}, x -> {is_finite('x')})"
        return (
            f"{finite} AND exists({vector}, x -> x != 0)"
            if self.norm == "cosine"
            else finite
        )

    @property
    def must_match(self) -> list[str]:
        return [f"array_size({quote(self.column)})"]

    @property
    def features(self) -> list[str]:
        return [self.column]

    def formula(self, schema: StructType) -> DistanceFormula:
        return DistanceFormula(self.norm)

    def _arrays(self) -> tuple[str, str]:
        return quote(self.column), "array()"

    def _numbers_type(self, schema: StructType) -> str:
        """Keep float arrays as floats to halve the shuffle size. They are upcast to double only inside the tasks."""
        return (
            "array<float>"
            if isinstance(schema[self.column].dataType.elementType, FloatType)
            else "array<double>"
        )
