"""Parse pipe-delimited tables embedded in the text of an ERP list export.

::

    Billing items
    |Doc.no.     | Ref. value|On         |
    |------------------------------------|
    |90000038086 |  3,586.67-|06.12.2023 |

A table line starts with a pipe. A header is a table line that contains the marker cells. It applies
until the next header, because long lists repeat it or change their layout. Each export is parsed
within a single DataFrame row, so its lines are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from cashcycle.functions.arrays import evaluate_once, index_of
from cashcycle.functions.text import null_if_empty, snake_case, trimmed

_SPACE = r"[ \t\r\n]*+"
_TABLE_LINE = rf"^{_SPACE}\|"


@dataclass(frozen=True)
class TableLine:
    """Column expressions for accessing a table line that follows a header."""

    line_no: Column
    fits_header: Column
    _cells: Column
    _header: Column

    def cell(self, index: Column | int) -> Column:
        """Return the trimmed cell at a 0-based index, or null if out of bounds."""
        return trimmed(get(self._cells, index))

    def under(self, label: str) -> Column:
        """Return the trimmed cell in the first column with this label, or null if there is none."""
        return self.cell(self._header["positions"][label])

    def fields(self) -> Column:
        """Return a ``(column_name, field_value)`` struct per cell, with null for empty values."""
        return zip_with(
            _number_labels(self._header["labels"]),
            self._cells,
            lambda name, cell: struct(
                name.alias("column_name"),
                null_if_empty(trimmed(cell)).alias("field_value"),
            ),
        )


@dataclass(frozen=True)
class PipeTable:
    """Parser for one type of list export, identified by the ``markers`` among its header cells."""

    markers: tuple[str, ...]

    def has_header(self, text: Column) -> Column:
        """Check whether the text contains a header. Never returns null."""
        return coalesce(exists(split(text, "\n"), self._is_header), lit(False))

    def last_header(self, text: Column) -> Column:
        """Return the last header line verbatim, or null if there is none."""
        return try_element_at(F.filter(split(text, "\n"), self._is_header), lit(-1))

    def read(
        self,
        text: Column,
        labels: Sequence[str],
        parse_line: Callable[[TableLine], Column],
        normalize: Callable[[Column], Column] = snake_case,
    ) -> Column:
        """Apply ``parse_line`` to each table line after a header and return the non-null results.

        ``labels`` are the header labels, after ``normalize``, that ``parse_line`` may look up.
        Their positions are resolved once per header. Line numbers are 1-based and count every line
        of the text. The result is an array column.
        """

        def parse_header(header_line: Column) -> Column:
            return evaluate_once(
                transform(split_cells(header_line), lambda label: normalize(label)),
                lambda names: struct(
                    names.alias("labels"),
                    struct(
                        *[index_of(names, label).alias(label) for label in labels]
                    ).alias("positions"),
                ),
            )

        def parse_row(line: Column, line_no: Column, header: Column) -> Column:
            result = evaluate_once(
                split_cells(line),
                lambda cells: parse_line(
                    TableLine(
                        line_no, size(cells) == size(header["labels"]), cells, header
                    )
                ),
            )
            return when(line.rlike(_TABLE_LINE), result)

        def parse_section(
            lines: Column, header_no: Column, next_header_no: Column
        ) -> Column:
            last_line_no = coalesce(next_header_no - 1, size(lines))
            return evaluate_once(
                parse_header(get(lines, header_no - 1)),
                lambda header: transform(
                    F.slice(lines, header_no + 1, last_line_no - header_no),
                    lambda line, offset: parse_row(
                        line, header_no + offset + 1, header
                    ),
                ),
            )

        def parse_sections(lines: Column) -> Column:
            header_nos = transform(
                lines, lambda line, i: when(self._is_header(line), i + 1)
            )
            return evaluate_once(
                array_compact(header_nos),
                lambda starts: transform(
                    starts,
                    lambda start, i: parse_section(lines, start, get(starts, i + 1)),
                ),
            )

        sections = evaluate_once(split(coalesce(text, lit("")), "\n"), parse_sections)
        return array_compact(flatten(sections))

    def _is_header(self, line: Column) -> Column:
        lookaheads = "".join(
            rf"(?=.*?\|{_SPACE}\Q{marker}\E{_SPACE}(?:\||\z))"
            for marker in self.markers
        )
        return line.contains(self.markers[0]) & line.rlike(
            f"(?s)^{lookaheads}{_TABLE_LINE}"
        )


def split_cells(line: Column) -> Column:
    """Split a table line into untrimmed cells."""
    return split(btrim(trimmed(line), lit("|")), r"\|")


def column_names(header_line: Column) -> Column:
    """Return the header labels in snake case, suffixing duplicates as in ``on``, ``on_2``."""
    labels = transform(split_cells(header_line), lambda label: snake_case(label))
    return evaluate_once(labels, _number_labels)


def _number_labels(labels: Column) -> Column:
    def suffix_duplicate(label: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(labels, 1, index + 1), lambda other: other == label)
        )
        return when(occurrence > 1, concat(label, lit("_"), occurrence)).otherwise(
            label
        )

    return transform(labels, suffix_duplicate)
