"""Row-level validation: parse raw text, then split the rows into valid and rejected records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation

from fundwright.errors import MAX_EXAMPLES, DataQualityError
from fundwright.functions.parsing import is_blank
from fundwright.functions.sql import exprs
from fundwright.operators.frames import with_columns_evaluated_once
from fundwright.sources.schemas import MALFORMED, TEXT_PREFIX, UNDECLARED


@dataclass(frozen=True)
class ValidationRule:
    """A data quality rule for a single column.

    `broken` is a SQL predicate that is true on a violation and never null; it refers to a parsed column
    as `_<column>`. Violating a `rejecting` rule rejects the row, and violating a `fatal` rule fails a strict run.
    """

    column: str
    reason: str
    broken: str
    fatal: bool = True
    rejecting: bool = True


def present(column: str, *, fatal: bool = True) -> ValidationRule:
    """Build a rule that requires `column` to be non-null."""
    return ValidationRule(column, "missing", f"{column} IS NULL", fatal)


def readable(
    column: str, reason: str, *, fatal: bool = True, rejecting: bool = True
) -> ValidationRule:
    """Build a rule that requires non-null values of `column` to parse successfully."""
    return ValidationRule(
        column, reason, f"_{column} IS NULL AND {column} IS NOT NULL", fatal, rejecting
    )


def _with_parse_rules(
    rules: Sequence[ValidationRule], text_columns: Mapping[str, str]
) -> list[ValidationRule]:
    """Add rules for unparseable typed values and malformed records, suppressing the violations they cause."""
    for column, text_column in text_columns.items():
        if text_column != MALFORMED:
            reason = "bad_code" if column.endswith("_code") else "bad_number"
            parse_rule = ValidationRule(
                column, reason, f"{column} IS NULL AND NOT ({is_blank(text_column)})"
            )
            rules = [
                parse_rule,
                *(
                    (
                        _suppress_rule_when(parse_rule, rule)
                        if rule.column == column
                        else rule
                    )
                    for rule in rules
                ),
            ]
    if "record" in text_columns:
        malformed_rule = ValidationRule(
            "record", "malformed_row", f"{MALFORMED} IS NOT NULL"
        )
        rules = [
            malformed_rule,
            *(_suppress_rule_when(malformed_rule, rule) for rule in rules),
        ]
    return list(rules)


def _suppress_rule_when(
    root_cause: ValidationRule, rule: ValidationRule
) -> ValidationRule:
    return replace(rule, broken=f"({rule.broken}) AND NOT ({root_cause.broken})")


class TableValidator:
    """Validate a raw table against a set of rules. `parsers` maps text columns to the SQL that parses them.

    Columns of `raw_df` that start with an underscore are either helper columns for the parsers or raw text
    preserved by `Dataset.conform`. A malformed record or an unparseable typed value is always a violation.
    """

    def __init__(
        self,
        dataset: str,
        raw_df: DataFrame,
        parsers: Mapping[str, str],
        rules: Sequence[ValidationRule],
        *,
        strict: bool = False,
    ):
        self.raw = raw_df
        self._dataset = dataset
        self._columns = [
            column
            for column in raw_df.columns
            if column == UNDECLARED or not column.startswith("_")
        ]
        text_columns = {column: TEXT_PREFIX + column for column in self._columns} | {
            "record": MALFORMED
        }
        self._texts = {
            column: source
            for column, source in text_columns.items()
            if source in raw_df.columns
        }
        self._parsed_columns = {column: f"_{column}" for column in parsers}
        self._rules = _with_parse_rules(rules, self._texts)
        self.parsed = with_columns_evaluated_once(
            raw_df, {f"_{column}": parser for column, parser in parsers.items()}
        )
        if strict:
            self.enforce()

    def passes(self, despite: Sequence[str] = ()) -> str:
        """Return a SQL predicate for parsed rows that pass every rejecting rule, ignoring reasons in `despite`."""
        rules = (
            rule
            for rule in self._rules
            if rule.rejecting and rule.reason not in despite
        )
        return " AND ".join(f"NOT ({rule.broken})" for rule in rules)

    def valid(
        self, replacements: Mapping[str, str] | None = None, despite: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows, with parsed values or the given `replacements` in place of raw values."""
        column_exprs = {**self._parsed_columns, **(replacements or {})}
        return self.parsed.filter(self.passes(despite)).selectExpr(
            *(
                f"{column_exprs.get(column, column)} AS {column}"
                for column in self._columns
            )
        )

    def rejects(
        self, observation: Observation | None = None, despite: Sequence[str] = ()
    ) -> DataFrame:
        """Return rejected rows with their raw values and a `reject_reason` such as `bad_date:nav_date|missing:nav`.

        Rows from CSV also have `raw_record`, the original text of a malformed record. If given, `observation`
        records the valid row count as `passed`, which avoids a second scan of the table.
        """
        flagged_df = self.parsed.selectExpr("*", f"{self.passes(despite)} AS _passes")
        if observation is not None:
            # Spark interprets observed expressions row by row, so the rules are precomputed in `_passes`.
            flagged_df = flagged_df.observe(
                observation, *exprs("count_if(_passes) AS passed")
            )
        rules = (
            rule
            for rule in self._rules
            if rule.rejecting and rule.reason not in despite
        )
        reason_exprs = (
            f"IF({rule.broken}, '{rule.reason}:{rule.column}', NULL)" for rule in rules
        )
        # `array_compact` keeps the reasons out of the scan's generated method, which would be too large to compile.
        return flagged_df.filter("NOT _passes").selectExpr(
            *(
                f"{self._texts.get(column, column)} AS {column}"
                for column in self._columns
            ),
            *([f"{MALFORMED} AS raw_record"] if "record" in self._texts else []),
            f"concat_ws('|', array_compact(array({', '.join(reason_exprs)}))) AS reject_reason",
        )

    def enforce(self, also: Sequence[str] = ()) -> None:
        """Raise `DataQualityError` with example values if a fatal rule, or one with a reason in `also`, is violated."""
        violation_structs = ", ".join(
            f"""struct({rule.broken} AS broken, '{rule.reason}:{rule.column}' AS fault,
                       string({self._texts.get(rule.column, rule.column)}) AS value)"""
            for rule in self._rules
            if rule.fatal or rule.reason in also
        )
        examples = (
            self.parsed.selectExpr(f"inline(array({violation_structs}))")
            .filter("broken")
            .distinct()
            .selectExpr(
                "fault",
                "value",
                "row_number() OVER (PARTITION BY fault ORDER BY value) AS example_no",
            )
            .filter(f"example_no <= {MAX_EXAMPLES}")
            .collect()
        )
        violations: dict[str, list[str | None]] = {}
        for example in sorted(examples, key=lambda row: (row.fault, row.example_no)):
            violations.setdefault(example.fault, []).append(example.value)
        if violations:
            raise DataQualityError(f"{self._dataset} has invalid values: {violations}")
