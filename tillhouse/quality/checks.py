"""Data quality check types and the queries that find their violations.

Each query batches any number of checks of one type into a shared scan per relation. It returns
`relation`, `column_name` and the failing rows or values; an empty result means all checks pass.
Only `NotNull` treats nulls as violations.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import attrgetter, or_
from typing import ClassVar, Protocol, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import MONEY
from tillhouse.operators import broadcast_if_few, matching, materialize, union_all
from tillhouse.operators.id_sets import word_index, find_words_with_duplicates


class Relations(Protocol):
    """The tables and views that checks refer to by name."""

    def rows(self, relation: str) -> DataFrame: ...

    def row_id(self, relation: str) -> Column:
        """Return a bigint column that identifies a failing row."""

    def origin(self, relation: str, column: str) -> tuple[str, str]:
        """Return the simplest relation and column that have the same value and row ID in every row."""
        return relation, column


@dataclass(frozen=True)
class Check:
    relation: str
    column: str

    kind: ClassVar[str]

    def suspects(self) -> Column:
        """Return a predicate for rows that violate the check, or might once compared with other rows."""
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class Unique(Check):
    kind = "unique"


@dataclass(frozen=True)
class NotNull(Check):
    kind = "not_null"

    def suspects(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    values: tuple[str, ...]

    kind = "accepted_values"

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange(Check):
    minimum: int | None = None
    maximum: int | None = None
    inclusive: bool = True

    kind = "accepted_range"

    def suspects(self) -> Column:
        value = F.col(self.column)
        low = F.lit(self.minimum)
        high = F.lit(self.maximum)
        return (
            (value < low) | (value > high)
            if self.inclusive
            else (value <= low) | (value >= high)
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Foreign key check: each value must exist in the parent's `parent_column`, which defaults to `column`."""

    parent: str
    parent_column: str | None = None

    kind = "relationships"

    @property
    def target(self) -> tuple[str, str]:
        return self.parent, self.parent_column or self.column


C = TypeVar("C", bound=Check)


def find_duplicate_values(relations: Relations, checks: Sequence[Unique]) -> DataFrame:
    """Return each duplicate `value`, cast to string, with its `occurrences`."""

    def get_column_type(check: Check) -> str:
        return (
            relations.rows(check.relation).schema[check.column].dataType.simpleString()
        )

    def find_candidates(
        same_type_checks: Sequence[Unique], value_type: str
    ) -> DataFrame:
        candidates = _find_candidate_violations(relations, same_type_checks, value_type)
        if value_type != "bigint":
            return candidates
        # Count IDs per bitmap word first. Only IDs in words with duplicates are reread and counted individually.
        words = find_words_with_duplicates(candidates, "value", "check")
        candidates = candidates.withColumn("_word", word_index("value"))
        return candidates.join(
            broadcast_if_few(words, words.count()), ["check", "_word"], "left_semi"
        )

    def find_duplicates(origin_checks: Sequence[Unique]) -> DataFrame:
        # Columns of the same type share a shuffle, and only the few duplicate values are cast to string.
        return union_all(
            _count_values(
                find_candidates(same_type_checks, value_type), same_type_checks
            ).filter(F.col("occurrences") > 1)
            for value_type, same_type_checks in _group_checks(
                origin_checks, get_column_type
            ).items()
        )

    return _evaluate_once_per_origin(relations, checks, find_duplicates)


def find_unexpected_values(
    relations: Relations, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Return each `value` that is not among the accepted values, with its `occurrences`."""
    return _count_values(
        _find_candidate_violations(relations, checks, "string"), checks
    )


def find_null_rows(relations: Relations, checks: Sequence[NotNull]) -> DataFrame:
    """Return the `row_id` of each row with a null in a checked column."""
    return _evaluate_once_per_origin(
        relations,
        checks,
        lambda batch: _find_candidate_violations(relations, batch, "string").select(
            *_names(batch), "row_id"
        ),
    )


def find_out_of_range_rows(
    relations: Relations, checks: Sequence[AcceptedRange]
) -> DataFrame:
    """Return the `row_id` and `value` of each row outside the accepted range."""
    return _find_candidate_violations(relations, checks, MONEY).select(
        *_names(checks), "row_id", "value"
    )


def find_orphan_rows(relations: Relations, checks: Sequence[Relationship]) -> DataFrame:
    """Return the `row_id` and `missing_key` of each row whose foreign key has no matching parent.

    Missing keys are computed eagerly from the distinct keys, so hot keys are deduplicated map-side.
    A second scan then selects the rows that reference them.
    """

    def find_orphans(
        parent: str, parent_column: str, child_checks: Sequence[Relationship]
    ) -> DataFrame:
        parent_keys = relations.rows(parent).select(F.col(parent_column).alias("value"))
        candidates = _find_candidate_violations(
            relations, child_checks, parent_keys.dtypes[0][1]
        )
        missing_keys = materialize(
            candidates.select("value")
            .distinct()
            .join(parent_keys, "value", "left_anti")
        )
        return matching(
            candidates, missing_keys, ["value"], missing_keys.count()
        ).select(*_names(child_checks), "row_id", F.col("value").alias("missing_key"))

    def evaluate_target(
        target: tuple[str, str], child_checks: Sequence[Relationship]
    ) -> DataFrame:
        return _evaluate_once_per_origin(
            relations, child_checks, partial(find_orphans, *target)
        )

    checks_by_target = _group_checks(
        checks, lambda check: relations.origin(*check.target)
    )
    return union_all(evaluate_target(*group) for group in checks_by_target.items())


def _evaluate_once_per_origin(
    relations: Relations,
    checks: Sequence[C],
    evaluate: Callable[[Sequence[C]], DataFrame],
) -> DataFrame:
    """Evaluate checks once per origin column, and report violations under each check's own relation and column."""
    by_origin = _group_checks(
        checks, lambda check: relations.origin(check.relation, check.column)
    )
    violations = evaluate(
        [
            replace(group[0], relation=relation, column=column)
            for (relation, column), group in by_origin.items()
        ]
    )

    def build_label_sql(check: Check) -> str:
        return f"named_struct('relation', '{check.relation}', 'column_name', '{check.column}')"

    cases = " ".join(
        f"WHEN '{'.'.join(key)}' THEN array({', '.join(map(build_label_sql, group))})"
        for key, group in by_origin.items()
    )
    return violations.selectExpr(
        f"inline(CASE concat(relation, '.', column_name) {cases} END)",
        *violations.columns[2:],
    )


def _count_values(candidates: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return (
        candidates.groupBy("check", "value")
        .agg(F.count("*").alias("occurrences"))
        .select(
            *_names(checks), F.col("value").cast("string").alias("value"), "occurrences"
        )
    )


def _find_candidate_violations(
    relations: Relations, checks: Sequence[Check], value_type: str
) -> DataFrame:
    """Return the `row_id`, `check` and `value` of each candidate violation. `check` is an index into `checks`."""

    def build_cell(check: Check) -> Column:
        return F.expr(
            f"named_struct('check', {checks.index(check)}, 'value', CAST(`{check.column}` AS {value_type}))"
        )

    def scan_relation(relation: str, relation_checks: list[Check]) -> DataFrame:
        if len(relation_checks) == 1:
            cells = build_cell(relation_checks[0])
        else:
            cells = F.explode(
                F.array(
                    *(
                        F.when(check.suspects(), build_cell(check))
                        for check in relation_checks
                    )
                )
            )
        return (
            relations.rows(relation)
            .filter(reduce(or_, (check.suspects() for check in relation_checks)))
            .select(relations.row_id(relation).alias("row_id"), cells.alias("cell"))
        )

    candidates = union_all(
        scan_relation(*group)
        for group in _group_checks(checks, attrgetter("relation")).items()
    )
    return candidates.filter(F.isnotnull("cell")).select("row_id", "cell.*")


def _names(checks: Sequence[Check]) -> list[Column]:
    return [
        F.lit([check.relation for check in checks])[F.col("check")].alias("relation"),
        F.lit([check.column for check in checks])[F.col("check")].alias("column_name"),
    ]


def _group_checks(
    checks: Iterable[C], key_fn: Callable[[C], Hashable]
) -> dict[Hashable, list[C]]:
    groups = defaultdict(list)
    for check in checks:
        groups[key_fn(check)].append(check)
    return groups
