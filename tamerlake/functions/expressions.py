"""Column expressions shared by the reports and maintenance jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight elements a species may carry, in report order.
ELEMENTS: tuple[str, ...] = ("Water", "Fire", "Air", "Earth", "Ice", "Electric", "Light", "Dark")

# Countries whose players the consistency report looks at.
NORTH_AMERICA: tuple[str, ...] = ("USA", "MEX", "CAN")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_country_code(code: str | Column) -> Column:
    """The sign-up client's test: exactly three characters and no lowercase letter.

    Digits, symbols and blanks pass ('12$' and ' CA' are valid); NULL fails.
    ``\\p{javaLowerCase}`` is Java's Character.isLowerCase, i.e. any Unicode
    lowercase letter.
    """
    c = col(code)
    return F.coalesce(
        (F.length(c) == 3) & ~c.rlike(r"\p{javaLowerCase}"),
        F.lit(False),
    )


def record_string(*cols: str | Column, sep: str = ":") -> Column:
    """Join fields as text; a NULL field is written as nothing, keeping its separator."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def scale_and_round(rating: str | Column, factor: str | Decimal) -> Column:
    """Multiply an integer by an exact decimal and round halves away from zero.

    Spark's ``round`` on a decimal is HALF_UP, which for a decimal means away
    from zero on both signs, as storing into an INTEGER column does.
    """
    d = Decimal(str(factor))
    exponent = d.as_tuple().exponent
    scale = max(0, -exponent if isinstance(exponent, int) else 0)
    digits = max(len(d.as_tuple().digits), scale + 1)
    factor_col = F.lit(d).cast(f"decimal({digits},{scale})")
    product = col(rating).cast("decimal(20,0)") * factor_col
    return F.round(product, 0).cast("int")


def next_month(year: str | Column, month: str | Column) -> tuple[Column, Column]:
    """The (year, month) after the given one; December rolls into January."""
    y, m = col(year), col(month)
    return (
        F.when(m >= 12, y + 1).otherwise(y).cast("int"),
        F.when(m >= 12, F.lit(1)).otherwise(m + 1).cast("int"),
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def slot_label(*slots: tuple[str, Column]) -> Column:
    """Join named flags into fixed slots: ('whale', w), ('lucky', l) -> 'whale-' etc."""
    return F.concat_ws(
        "-", *[F.when(flag, F.lit(name)).otherwise(F.lit("")) for name, flag in slots]
    )


def latest_row(*fields: str) -> Column:
    """Aggregate that keeps the newest rating row of a group.

    ``max`` over a struct compares field by field, so the struct
    (year, month, id, ...) picks the row with the greatest year, then month,
    then id.  Unlike a ``row_number`` window it aggregates partially before the
    shuffle, so an entity with a huge history never lands whole in one task.
    """
    return F.max(F.struct("year", "month", "id", *fields))
