"""Parse CSV records stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_record(line: Column) -> Column:
    """Split a CSV record of any width into an array of cells, preserving their quotes."""
    regex_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL))
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))


def unquote_csv_cell(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"')
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )
