"""Column expressions, all independent of the session and system time zones."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true if no value is null. Unlike `dropna`, this is pushed down to the file scan."""
    return reduce(and_, [as_column(value).isNotNull() for value in values])
