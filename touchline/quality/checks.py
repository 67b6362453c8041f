"""Data quality check definitions and a runner that counts their failures."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.functions.columns import literal, aliased_columns, unpivot
from touchline.functions.keys import pack_key, unpack_key
from touchline.operators.joins import union_by_name

# Resolves a table name to a DataFrame.
TableResolver = Callable[[str], DataFrame]

WHOLE_TABLE = "*"


class CountInput(NamedTuple):
    """Input to a weighted count: each row of `table` adds `weight` to the total for its `value`, unless null."""

    table: str
    value: str = "''"
    weight: int = 1


class FailureCounter(NamedTuple):
    """An aggregation that counts a check's failures without listing the failing rows.

    `failures` is a SQL expression for the failure count of one `value`. It can reference `row_count`
    (the value's total weight) and `is_known` (whether the value occurs in an input of weight 0).
    """

    entries: Sequence[CountInput]
    failures: str = "row_count"


@dataclass(frozen=True)
class Check:
    """A rule applied to one column of a model, or to the `WHOLE_TABLE`.

    `finds` is either a SQL predicate matching the model's invalid rows, or a function that takes a
    table resolver and returns the violations. A function requires its own table scans, unless
    `tally` provides a `FailureCounter`. `needs` names a non-model table that the check depends on.
    """

    model: str
    column: str
    rule: str
    finds: str | Callable[[TableResolver], DataFrame]
    tally: FailureCounter | None = None
    needs: str | None = None

    @property
    def name(self) -> str:
        return ".".join(
            part for part in (self.model, self.column, self.rule) if part != WHOLE_TABLE
        )

    @property
    def labels(self) -> dict[str, str]:
        """The column expressions that identify the check in a report."""
        return {
            "model": literal(self.model),
            "column_name": literal(self.column),
            "rule": literal(self.rule),
        }

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        """Return the rows counted as failures of this check."""
        return (
            self.finds(resolve_table)
            if callable(self.finds)
            else resolve_table(self.model).filter(self.finds)
        )


def run_checks(checks: Sequence[Check], resolve_table: TableResolver) -> DataFrame:
    """Return (model, column_name, rule, failures, status) for every check in order, without failing fast.

    All predicates and failure counters share one scan per table and one shuffle.
    """
    inputs_by_table: dict[str, list[dict]] = defaultdict(list)
    scan_dfs, when_clauses = [], []
    for check_id, check in enumerate(checks):
        counter = (
            check.tally
            if callable(check.finds)
            else FailureCounter(
                [CountInput(check.model, f"if({check.finds}, '', NULL)")]
            )
        )
        if counter:
            for count_input in counter.entries:
                inputs_by_table[count_input.table].append(
                    _count_input_exprs(check_id, count_input)
                )
        else:
            scan_dfs.append(
                check.violations(resolve_table).select(
                    *aliased_columns(
                        **_count_input_exprs(check_id, CountInput(check.model))
                    )
                )
            )
        when_clauses.append(
            f"WHEN {check_id} THEN bigint({counter.failures if counter else 'row_count'})"
        )
    scan_dfs += (
        resolve_table(name).selectExpr(unpivot(input_exprs))
        for name, input_exprs in inputs_by_table.items()
    )

    report_exprs = (
        {**check.labels, "failures": f"coalesce(found[{check_id}], 0)"}
        for check_id, check in enumerate(checks)
    )
    return (
        union_by_name(*scan_dfs)
        .filter("value IS NOT NULL")
        .groupBy("number", *aliased_columns(packed=pack_key("value")))
        .agg(*aliased_columns(row_count="sum(weight)", is_known="bool_or(weight = 0)"))
        .select("*", *aliased_columns(value=unpack_key("packed")))
        .groupBy("number")
        .agg(
            *aliased_columns(failures=f"sum(CASE number {' '.join(when_clauses)} END)")
        )
        .agg(
            *aliased_columns(
                found="map_from_entries(collect_list(struct(number, failures)))"
            )
        )
        .selectExpr(unpivot(report_exprs))
        .select("*", *aliased_columns(status="if(failures = 0, 'pass', 'fail')"))
    )


def _count_input_exprs(check_id: int, count_input: CountInput) -> dict[str, str]:
    return {
        "number": str(check_id),
        "value": f"string({count_input.value})",
        "weight": str(count_input.weight),
    }
